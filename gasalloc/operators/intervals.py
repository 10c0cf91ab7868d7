"""Clip, merge and compare validity intervals with inclusive date bounds.

Every window function here runs after aggregation to one row per key and day. Even a skewed
key with a third of all rows is therefore reduced map-side, and the size of its window
partition is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from gasalloc.functions.codes import has_point_id
from gasalloc.periods import Period

AggregateFn = Callable[[str], Column]


def expand_to_window_days(df: DataFrame, window: Period) -> DataFrame:
    """Repeat each row for every ``gas_day`` of the window."""
    return df.withColumn("gas_day", explode(window.day_array()))


def filter_window(df: DataFrame, window: Period) -> DataFrame:
    """Return the rows whose ``gas_day`` falls within the window."""
    return df.where(window.contains("gas_day"))


def active_in_period(points: DataFrame, period: Period) -> DataFrame:
    """Return the registry rows whose validity overlaps the period. Null bounds are not treated as open-ended."""
    return points.where(period.touched_by("valid_from", "valid_to"))


def point_timelines(points: DataFrame) -> DataFrame:
    """Return the registry rows usable in a point's history: those with a point id and a valid date range."""
    return points.where(has_point_id() & expr("valid_from <= valid_to"))


def clip_to_window(points: DataFrame, window: Period) -> DataFrame:
    """Keep the rows that overlap the window and clip their validity to its bounds."""
    return (
        active_in_period(points, window)
        .where("valid_from <= valid_to")
        .withColumns(
            {
                "valid_from": expr(f"greatest(valid_from, DATE '{window.start}')"),
                "valid_to": expr(f"least(valid_to, DATE '{window.end}')"),
            }
        )
    )


def explode_months(months: Sequence[Period]) -> Column:
    """Return a generator column that emits ``month``, ``month_from`` and ``month_to`` for each monthly period."""
    month_structs = ", ".join(
        f"named_struct('month', '{period.month}', 'month_from', DATE '{period.start}', 'month_to', DATE '{period.end}')"
        for period in months
    )
    return expr(f"inline(array({month_structs}))")


def split_by_month(df: DataFrame, months: Sequence[Period]) -> DataFrame:
    """Split each interval into one row per monthly period that it overlaps.

    Adds the period (``month``, ``month_from``, ``month_to``) and its intersection with the interval
    (``piece_from``, ``piece_to``). The periods are literals, which avoids per-row date
    arithmetic, and an interval that runs to the year 9999 costs no more than any other.
    """
    return (
        df.select("*", explode_months(months))
        .where("valid_from <= month_to AND valid_to >= month_from")
        .selectExpr(
            "*",
            "greatest(valid_from, month_from) AS piece_from",
            "least(valid_to, month_to) AS piece_to",
        )
    )


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_column: str = "valid_from",
    end_column: str = "valid_to",
    folds: Mapping[str, AggregateFn] | None = None,
    max_gap: str = "1",
) -> DataFrame:
    """Merge each key's intervals that overlap or start within ``max_gap`` of another's end.

    ``max_gap`` is a SQL expression; the default merges intervals on consecutive days. ``folds`` maps
    additional columns to aggregate functions, such as ``F.sum`` or ``F.max``. Each function is
    applied in two stages, so it must be associative.
    """
    aggregations = [
        F.max(end_column).alias(end_column),
        *(agg_fn(name).alias(name) for name, agg_fn in (folds or {}).items()),
    ]
    window_spec = Window.partitionBy(*keys).orderBy(start_column)
    previous_max_end = F.max(end_column).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = expr(
        f"IF(`{start_column}` <= reach + {max_gap}, NULL, `{start_column}`)"
    )
    return (
        df.groupBy(*keys, start_column)
        .agg(*aggregations)
        .withColumn("reach", previous_max_end)
        .withColumn(
            start_column,
            F.max(group_start).over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, start_column)
        .agg(*aggregations)
    )


def merge_consecutive_days(
    df: DataFrame, keys: Sequence[str], folds: Mapping[str, AggregateFn] | None = None
) -> DataFrame:
    """Merge each key's consecutive ``gas_day`` values into ranges from ``first_day`` to ``last_day``."""
    days = df.selectExpr("*", "gas_day AS first_day", "gas_day AS last_day")
    return merge_intervals(days, keys, "first_day", "last_day", folds)


def fill_missing_days(df: DataFrame, keys: Sequence[str], window: Period) -> DataFrame:
    """Fill gaps in a daily aggregate by adding a row of nulls for each key and missing day in the window."""
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY gas_day)"
    fill_ranges = filter_window(df, window).selectExpr(
        "*",
        f"IF(lag(gas_day) {over_clause} IS NULL, DATE '{window.start}', gas_day) AS fill_from",
        f"greatest(gas_day, coalesce(lead(gas_day) {over_clause} - 1, DATE '{window.end}')) AS fill_to",
    )
    value_columns = [name for name in df.columns if name not in (*keys, "gas_day")]
    return fill_ranges.selectExpr(
        "*", "explode(sequence(fill_from, fill_to)) AS filled_day"
    ).selectExpr(
        *keys,
        "filled_day AS gas_day",
        *(
            f"IF(filled_day = gas_day, {name}, NULL) AS {name}"
            for name in value_columns
        ),
    )


def count_interval_boundaries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, per key and ``gas_day``, the intervals that ``opened`` that day or ``closed`` the day before."""
    boundaries = df.selectExpr(
        *keys,
        "stack(2, valid_from, 1, 0, valid_to + 1, 0, 1) AS (gas_day, opened, closed)",
    )
    return boundaries.groupBy(*keys, "gas_day").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )


def find_overlap_periods(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the maximal date ranges where a key has overlapping intervals, with the peak overlap count of each.

    Uses a sweep line over the interval boundaries to avoid a self-join.
    """
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("gas_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        count_interval_boundaries(df, keys)
        .withColumn("depth", F.sum(expr("opened - closed")).over(cumulative_window))
        .withColumn("depth_before", expr("depth - opened + closed"))
        .where("depth > 1 OR depth_before > 1")
        .withColumn(
            "overlap_from",
            F.max(expr("IF(depth_before < 2, gas_day, NULL)")).over(cumulative_window),
        )
        .groupBy(*keys, "overlap_from")
        .agg(expr("max(gas_day) - 1 AS overlap_to"), F.max("depth").alias("max_depth"))
    )
