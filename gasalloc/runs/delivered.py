"""Allocation run that reads delivered registry files directly and records an outcome for every line."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gasalloc.execution import run_concurrently, materialize_to_parquet
from gasalloc.functions.codes import treatment_group
from gasalloc.functions.volumes import total
from gasalloc.operators.allocation import Allocation
from gasalloc.periods import Period
from gasalloc.reports.registry import find_unallocated_points
from gasalloc.runs.allocation import AllocationRun
from gasalloc.runs.loading import choose_registry, add_company_class, load_basis
from gasalloc.sources import sinks
from gasalloc.sources.inputs import Inputs
from gasalloc.sources.readers import REGISTRY_COLUMNS
from gasalloc.sources.registry_files import validate_lines

_LINE_KEY = ("file_name", "line_no")


def line_outcomes(
    lines: DataFrame, allocation: Allocation, profiles: DataFrame
) -> DataFrame:
    """Return each line's ``outcome`` with its detail row count, anomaly count and volume.

    ``lines`` must include the rejection ``reason``, and ``allocation`` must be built from the accepted lines.
    The outcome is the rejection reason if there is one, then the reason the row was dropped, and
    otherwise 'outside_window', 'anomalous' or 'allocated'.
    """
    dropped_df = find_unallocated_points(
        allocation.points, profiles, allocation.window, _LINE_KEY
    )
    allocated_df = allocation.months().selectExpr(
        *_LINE_KEY, "row_count AS detail_rows", "anomaly_rows", "smc"
    )
    outcome = """coalesce(max(reason), CASE WHEN sum(detail_rows) IS NULL THEN 'outside_window'
                                            WHEN sum(anomaly_rows) > 0 THEN 'anomalous' ELSE 'allocated' END)"""
    return (
        lines.select(*_LINE_KEY, "reason")
        .unionByName(dropped_df)
        .unionByName(allocated_df, allowMissingColumns=True)
        .groupBy(*_LINE_KEY)
        .agg(
            expr(outcome).alias("outcome"),
            total("detail_rows"),
            total("anomaly_rows"),
            total("smc"),
        )
    )


class DeliveredFilesRun(AllocationRun):
    """An :class:`AllocationRun` that uses the accepted lines of ``inputs.registry_lines_path`` as its registry.

    Rejected lines are written to ``quarantine`` and per-line results to ``line_outcomes``. These outputs
    exist to diagnose bad deliveries, so a month with no rows warns instead of failing the run.
    The fallback registry is not used.
    """

    outcomes: DataFrame | None = None

    def __init__(self, inputs: Inputs, window: Period, mode: str, output: str) -> None:
        delivered_inputs = replace(
            inputs, points_path=inputs.registry_lines_path, fallback_path=None
        )
        super().__init__(delivered_inputs, window, mode, output)

    def _load(self) -> tuple[Allocation, list[Period]]:
        def validate_and_stage_lines() -> DataFrame:
            lines = validate_lines(self.inputs.registry_lines()).where("line_no != 1")
            pruned_lines = lines.withColumn(
                "line_text", expr("IF(reason IS NULL, NULL, line_text)")
            )
            return materialize_to_parquet(
                add_company_class(self.inputs, pruned_lines), "lines"
            )

        self._lines, basis = run_concurrently(
            self.spark,
            validate_and_stage_lines,
            lambda: load_basis(self.inputs, self.window, self.mode),
        )
        accepted_lines = self._lines.where("reason IS NULL")
        points = accepted_lines.select(
            *_LINE_KEY,
            *REGISTRY_COLUMNS,
            "company",
            treatment_group().alias("treatment_group"),
        )
        return choose_registry(points, None, basis, self.mode, strict=False)

    def _account_for_input(self) -> None:
        rejected_lines = self._lines.where("reason IS NOT NULL").select(
            *_LINE_KEY, "reason", "line_text"
        )
        sinks.write_csv(rejected_lines, self.path("quarantine"))
        outcomes = line_outcomes(self._lines, self.allocation, self.inputs.profiles())
        self.outcomes = sinks.publish_csv(outcomes, self.path("line_outcomes"))
