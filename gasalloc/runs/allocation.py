"""Main pipeline: allocate a window and publish its detail, aggregates, anomalies and manifest.

Output directory layout (all datasets are CSV with a header)::

    detail/month=/company=/bucket=      point-day rows
    by_company/month=                   the three daily aggregates
    by_station/month=
    by_seller_profile/month=
    anomalies/month=                    point-days without a volume
    control_totals/month=               row count, null count, volume and anomalies per detail file
    quarantine                          registry rows with unparseable dates
    manifest                            one row, written last
    _progress.json                      completed months

The output is complete if and only if the manifest is non-empty. Runs with a large number of point-days
compress the ``detail``, ``by_seller_profile`` and ``anomalies`` files; see :mod:`gasalloc.sources.sinks`.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from gasalloc import filesystem
from gasalloc.execution import run_concurrently, materialize_to_parquet
from gasalloc.functions.codes import ALL
from gasalloc.functions.days import month_label
from gasalloc.functions.volumes import total
from gasalloc.modes import parse_mode_series
from gasalloc.operators import aggregates
from gasalloc.operators.allocation import DETAIL_SEGMENT, Allocation, allocation_detail
from gasalloc.operators.anomalies import find_anomalies, run_anomaly_total
from gasalloc.operators.basis import AllocationBasis
from gasalloc.operators.registry import FALLBACK, PRIMARY
from gasalloc.operators.segments import union_segments
from gasalloc.periods import Period
from gasalloc.reports.quality import control_totals
from gasalloc.runs.loading import (
    choose_registry,
    add_company_class,
    load_basis,
    load_run_allocation,
    uses_fallback,
)
from gasalloc.runs.progress import RunProgress
from gasalloc.sources import sinks
from gasalloc.sources.inputs import Inputs
from gasalloc.sources.readers import read_and_flag_points


@dataclass(frozen=True)
class OutputSpec:
    """Definition of an output dataset: its compute function and partition columns.

    A ``bulky`` dataset may have as many rows as the allocation has point-days.
    """

    compute: Callable[[Allocation], DataFrame]
    split_by: tuple[str, ...] = ("month",)
    bulky: bool = False

    def rows(self, allocation: Allocation) -> DataFrame:
        df = self.compute(allocation)
        return df if "month" in df.columns else df.withColumn("month", month_label())


OUTPUTS = {
    "detail": OutputSpec(
        lambda allocation: allocation_detail(allocation.days_for_files()),
        DETAIL_SEGMENT,
        bulky=True,
    ),
    "by_company": OutputSpec(aggregates.aggregate_by_company),
    "by_station": OutputSpec(aggregates.aggregate_by_station),
    "by_seller_profile": OutputSpec(aggregates.aggregate_by_seller_profile, bulky=True),
    "anomalies": OutputSpec(
        lambda allocation: find_anomalies(allocation.anomalous_days()), bulky=True
    ),
}
AGGREGATES = ("by_company", "by_station", "by_seller_profile")
CONTROL_TOTALS = "control_totals"


def allocate(inputs: Inputs, window: Period, mode: str) -> Allocation:
    """Build the allocation for a run, raising an error if the inputs fail the preflight checks."""
    return load_run_allocation(inputs, window, mode, strict=True)


def build_run_manifest(
    kpis: DataFrame, inputs: Inputs, window: Period, mode: str
) -> DataFrame:
    """Build the single-row manifest with the run's parameters, input paths and unallocated volume."""
    return run_anomaly_total(kpis).select(
        lit(window.start).alias("start_date"),
        lit(window.end).alias("end_date"),
        lit(mode).alias("mode"),
        "anomalous_volume",
        lit(inputs.points_path).alias("points_path"),
        lit(inputs.stations_path).alias("stations_path"),
        lit(inputs.weather_path).alias("weather_path"),
        "anomalous_volume_row_weighted",
        lit(inputs.fallback_path if uses_fallback(inputs, mode) else "none").alias(
            "secondary_points_path"
        ),
    )


class AllocationRun:
    """A run that allocates one window and writes the results to an output directory.

    The constructor validates the arguments and inputs without modifying the directory. :meth:`publish`
    writes all months in one pass; :meth:`resume` writes month by month and skips those completed
    by an earlier attempt.
    """

    def __init__(self, inputs: Inputs, window: Period, mode: str, output: str) -> None:
        parse_mode_series(mode)
        self.spark = inputs.spark
        self.inputs = inputs
        self.window = window
        self.mode = mode
        self.output = output
        self.allocation, fallback_months = self._load()
        self._monthly = {
            **OUTPUTS,
            CONTROL_TOTALS: OutputSpec(
                partial(control_totals, fallback_months=fallback_months)
            ),
        }
        point_days = self.allocation.expected_rows()
        self._expected_rows = {
            name: point_days if spec.bulky else 0
            for name, spec in self._monthly.items()
        }
        self._schemas: dict[str, StructType] = {}
        self._pools: Allocation | None = None
        self._pooling = Lock()

    def _load(self) -> tuple[Allocation, list[Period]]:
        """Parse each input once and stage a cleaned registry for all outputs. Point-days are not materialized."""
        registry_readers = {PRIMARY: self.inputs.raw_points}
        if uses_fallback(self.inputs, self.mode):
            registry_readers[FALLBACK] = self.inputs.raw_fallback

        def stage_registry() -> DataFrame:
            flagged_dfs = (
                read_and_flag_points(reader(), self.window).withColumn(
                    "source", lit(source)
                )
                for source, reader in registry_readers.items()
            )
            return materialize_to_parquet(
                add_company_class(self.inputs, union_segments(*flagged_dfs)), "registry"
            )

        def prepare_basis() -> AllocationBasis:
            """Load the basis and precompute its derived lookups while the registry is still being read."""
            basis = load_basis(self.inputs, self.window, self.mode)
            run_concurrently(self.spark, lambda: basis.ties, lambda: basis.rate_table)
            return basis

        self._screened, basis = run_concurrently(
            self.spark, stage_registry, prepare_basis
        )
        points_by_source = {
            source: self._screened.where(col("source") == source).drop(
                "source", "unreadable"
            )
            for source in registry_readers
        }
        return choose_registry(
            points_by_source[PRIMARY],
            points_by_source.get(FALLBACK),
            basis,
            self.mode,
            strict=True,
        )

    def _account_for_input(self) -> None:
        """Quarantine registry rows with unparseable dates, which cannot be assigned to a month."""
        unparseable_df = self._screened.where("unreadable IS NOT NULL").select(
            "unreadable.*", "source"
        )
        sinks.write_csv(unparseable_df, self.path("quarantine"))

    def _pooled(self) -> Allocation:
        """Lazily materialize the pools shared by the three aggregates, blocking concurrent callers until ready."""
        with self._pooling:
            self._pools = self._pools or aggregates.materialize_shared_pools(
                self.allocation
            )
            return self._pools

    def rows(self, name: str, period: Period | None = None) -> DataFrame:
        """Compute one of the :data:`OUTPUTS` or the control totals, for the full window or a single month."""
        allocation = self._pooled() if name in AGGREGATES else self.allocation
        df = self._monthly[name].rows(
            allocation.during(period) if period else allocation
        )
        self._schemas[name] = df.schema
        return df.where(col("month") == period.month) if period else df

    def path(self, *parts: str) -> str:
        return filesystem.join_path(self.output, *parts)

    def read(self, name: str) -> DataFrame:
        """Read back a written dataset, including its ``month`` column. Accepts the same names as :meth:`rows`."""
        return sinks.read_csv(
            self.spark,
            self.path(name),
            self._schemas.get(name) or self.rows(name).schema,
        )

    def summary(self) -> DataFrame:
        """Compute control totals from the written files, per output and month."""
        columns = ("month", "smc", "annual_volume")
        written_df = union_segments(
            *(
                self.read(name).selectExpr(f"'{name}' AS output_name", *columns)
                for name in OUTPUTS
            )
        )
        return written_df.groupBy("output_name", "month").agg(
            expr("count(*) AS row_count"), total("smc"), total("annual_volume")
        )

    def publish(self) -> None:
        """Write all outputs, overwriting the results of any earlier run in the directory."""
        progress = self.start_over()
        run_concurrently(
            self.spark,
            partial(self._for_each, self._monthly, self._replace),
            self._account_for_input,
        )
        self._record(progress, self.window.months())
        self._write_manifest()

    def publish_preview(self) -> None:
        """Overwrite only the aggregates and anomalies. The output has no valid manifest until a full run completes."""
        self.start_over()
        self._for_each([*AGGREGATES, "anomalies"], self._replace)

    def resume(self) -> RunProgress:
        """Write the remaining incomplete months, then the manifest.

        Completed months are skipped even if the inputs have changed; use :meth:`publish` to pick up changes.
        """
        progress = self.begin_attempt()
        for period in self.window.months():
            if period.month not in progress.completed:
                self.complete_month(progress, period)
        self._account_for_input()
        self._write_manifest()
        return progress

    def begin_attempt(self) -> RunProgress:
        """Resume from the saved progress if its arguments match; otherwise start a new run."""
        progress = RunProgress.load(self.spark, self.output)
        if progress is None or progress.arguments != self._arguments():
            return self.start_over()
        progress.attempt += 1
        progress.save(self.spark, self.output)
        return progress

    def write_month(
        self,
        progress: RunProgress,
        period: Period,
        names: Collection[str] | None = None,
    ) -> None:
        """Write one month of the named outputs (all by default) without marking it complete.

        The first month of a run fully overwrites each output, removing stale partitions from other runs.
        """

        def write_output(name: str) -> None:
            df = self.rows(name, period)
            partition_cols = self._monthly[name].split_by
            if progress.completed:
                sinks.overwrite_csv_partition(
                    df,
                    self.path(name),
                    partition_cols,
                    period.month,
                    self._expected_rows[name],
                )
            else:
                sinks.write_csv(
                    df,
                    self.path(name),
                    partition_cols,
                    expected_rows=self._expected_rows[name],
                )

        self._for_each(names or self._monthly, write_output)

    def complete_month(self, progress: RunProgress, period: Period) -> None:
        self.write_month(progress, period)
        self._record(progress, [period])

    def _arguments(self) -> dict[str, str]:
        return {
            "window": str(self.window),
            "mode": self.mode,
            **self.inputs.description(),
        }

    def start_over(self) -> RunProgress:
        """Mark the output as incomplete by truncating any existing manifest and resetting progress."""
        if filesystem.exists(self.spark, self.path("manifest")):
            placeholder_totals = self.spark.sql(
                "SELECT 0D AS anomalous_volume, 0L AS null_smc"
            )
            sinks.write_csv(
                self._manifest(placeholder_totals).limit(0), self.path("manifest")
            )
        progress = RunProgress(self._arguments())
        progress.save(self.spark, self.output)
        return progress

    def _record(self, progress: RunProgress, periods: Iterable[Period]) -> None:
        progress.completed.update(
            {period.month: progress.attempt for period in periods}
        )
        progress.save(self.spark, self.output)

    def _for_each(
        self, names: Collection[str], write_output: Callable[[str], None]
    ) -> None:
        run_concurrently(self.spark, *(partial(write_output, name) for name in names))

    def _replace(self, name: str) -> None:
        partition_cols = self._monthly[name].split_by
        sinks.write_csv(
            self.rows(name),
            self.path(name),
            partition_cols,
            expected_rows=self._expected_rows[name],
        )

    def _manifest(self, monthly_totals: DataFrame) -> DataFrame:
        return build_run_manifest(
            monthly_totals.withColumnRenamed("null_smc", "anomaly_rows"),
            self.inputs,
            self.window,
            self.mode,
        )

    def _write_manifest(self) -> None:
        """Write the manifest from the persisted control totals, so it covers months written by any attempt."""
        monthly_totals = self.read(CONTROL_TOTALS).where(col("bucket") == ALL)
        sinks.write_csv(self._manifest(monthly_totals), self.path("manifest"))
