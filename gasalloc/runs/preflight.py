"""Validate a run's inputs before any output is written."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from gasalloc.functions.days import month_label
from gasalloc.functions.volumes import total
from gasalloc.modes import BEST, FINAL, parse_mode_series
from gasalloc.operators.intervals import filter_window
from gasalloc.operators.registry import count_rows_per_month
from gasalloc.operators.weather import with_factor_row_count
from gasalloc.periods import Period

_COUNTS = ("profile_rows", "primary_rows", "fallback_rows", "series_rows")
_PROBLEM_MESSAGES = {
    "no_series": "its weather series has no stamped row",
    "no_profiles": "there are no load profiles",
    "no_registry": "there are no registry rows",
}


class PreflightError(ValueError):
    """Raised when input data required by the run is missing."""


class IncompleteInputsWarning(UserWarning):
    """Issued when a result is computed from inputs that failed the preflight checks."""


def build_preflight_report(
    publications: DataFrame,
    profiles: DataFrame,
    primary: DataFrame,
    fallback: DataFrame | None,
    window: Period,
    modes: Sequence[str],
) -> DataFrame:
    """Return one row per mode and month with its input row counts and the first ``problem``, if any.

    ``series_rows`` counts the ``publications`` of the mode's series over the whole window.
    """
    exploded_modes = explode(lit(list(modes))).alias("mode")
    exploded_months = explode(lit([period.month for period in window.months()])).alias(
        "month"
    )
    matching_modes = array_compact(array(*map(_mode_if_series_matches, modes)))

    monthly_counts = {
        "profile_rows": filter_window(profiles, window)
        .groupBy(month_label().alias("month"))
        .count(),
        "primary_rows": count_rows_per_month(primary, window.months()),
    }
    if fallback is not None:
        monthly_counts["fallback_rows"] = count_rows_per_month(
            fallback, window.months()
        )
    window_publications = with_factor_row_count(filter_window(publications, window))
    series_counts = window_publications.groupBy("priority").agg(
        expr("sum(factor_rows) AS series_rows")
    )

    zero_counts = primary.sparkSession.range(1, numPartitions=1).selectExpr(
        *(f"0L AS {name}" for name in _COUNTS)
    )
    counts = zero_counts.select("*", exploded_modes).select("*", exploded_months)
    for source_counts in (
        series_counts.select(
            "series_rows", explode(matching_modes).alias("mode")
        ).select("*", exploded_months),
        *(
            df.select("month", col("count").alias(name), exploded_modes)
            for name, df in monthly_counts.items()
        ),
    ):
        counts = counts.unionByName(source_counts, allowMissingColumns=True)

    problem = expr(
        f"""CASE WHEN series_rows = 0 AND mode != '{BEST}' THEN 'no_series'
                 WHEN profile_rows = 0 THEN 'no_profiles'
                 WHEN primary_rows = 0 AND (mode != '{FINAL}' OR fallback_rows = 0) THEN 'no_registry' END"""
    )
    return (
        counts.groupBy("mode", "month")
        .agg(*map(total, _COUNTS))
        .withColumn("problem", problem)
    )


def _mode_if_series_matches(mode: str) -> Column:
    series = parse_mode_series(mode)
    return when(col("priority") == series.priority, mode) if series else lit(mode)


def validate_preflight_report(report: DataFrame, strict: bool = True) -> list[Row]:
    """Collect a :func:`build_preflight_report` result. On any problem, raise if ``strict``, otherwise warn."""
    rows = sorted(report.collect())
    months_by_problem: dict[tuple[str, str], list[str]] = {}
    for row in rows:
        if row.problem:
            months_by_problem.setdefault((row.mode, row.problem), []).append(row.month)
    problems = "; ".join(
        f"mode {mode!r} cannot run for {', '.join(months)}: {_PROBLEM_MESSAGES[problem]} ({problem})"
        for (mode, problem), months in months_by_problem.items()
    )
    if problems and strict:
        raise PreflightError(problems)
    if problems:
        warnings.warn(
            f"the figures are incomplete, since {problems}",
            IncompleteInputsWarning,
            stacklevel=2,
        )
    return rows
