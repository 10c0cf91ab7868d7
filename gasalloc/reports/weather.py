"""Completeness, stability and accuracy reports for the weather feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count_distinct,
    datediff,
    explode,
    expr,
    isnotnull,
    when,
)

from gasalloc.functions.days import day_count
from gasalloc.functions.volumes import NEUTRAL_FACTOR
from gasalloc.modes import FINAL_SERIES
from gasalloc.operators.intervals import filter_window, merge_consecutive_days
from gasalloc.operators.sequences import with_lead_and_position
from gasalloc.operators.weather import (
    SERIES_DAY_KEY,
    ZONE_DAY_KEY,
    latest_revision_counts,
    is_series,
    series_values,
    filter_valid_publications,
)
from gasalloc.periods import Period


def compute_series_horizon(feed: DataFrame) -> DataFrame:
    """Compute the date coverage of each series per zone.

    Any row with an issue timestamp counts as covering its day, so revisions need not be resolved.
    """
    coverage = (
        filter_valid_publications(feed)
        .groupBy("kind", "slot", "zone")
        .agg(
            F.min("gas_day").alias("first_day"),
            F.max("gas_day").alias("last_day"),
            count_distinct("gas_day").alias("days"),
        )
    )
    coverage = coverage.withColumn(
        "series_last_day", F.max("last_day").over(Window.partitionBy("kind", "slot"))
    )
    return coverage.withColumn("days_behind", datediff("series_last_day", "last_day"))


def find_tied_factors(feed: DataFrame) -> DataFrame:
    """Find zone-days where multiple rows of a series share the latest issue timestamp."""
    return (
        latest_revision_counts(feed)
        .fillna({"wkr": NEUTRAL_FACTOR})
        .groupBy(*SERIES_DAY_KEY, "issued_at")
        .agg(
            expr("sum(factor_rows) AS tied_rows"),
            expr("min(wkr) AS min_wkr"),
            expr("max(wkr) AS max_wkr"),
            expr("min(wkr) != max(wkr) AS conflicting"),
            expr("bool_or(priority = top_priority) AS used_by_best"),
        )
        .where("tied_rows > 1")
    )


def find_final_series_gaps(feed: DataFrame, window: Period) -> DataFrame:
    """Find each zone's date ranges with no final value, and count the days in each that another series covers."""
    latest_factor = expr(
        "max(IF(issued_at IS NULL, NULL, struct(issued_at, wkr))).wkr AS wkr"
    )
    factors = (
        filter_window(feed, window)
        .groupBy(*ZONE_DAY_KEY, "priority")
        .agg(latest_factor)
    )
    has_value = isnotnull("wkr")
    is_final = is_series(FINAL_SERIES)
    # The size of each collected set is bounded by the number of days in the window.
    zone_coverage = factors.groupBy("zone").agg(
        collect_set(when(has_value & is_final, col("gas_day"))).alias("final_days"),
        collect_set(when(has_value & ~is_final, col("gas_day"))).alias("other_days"),
    )
    missing_days = zone_coverage.withColumn(
        "gas_day", explode(array_except(window.day_array(), "final_days"))
    ).selectExpr(
        *ZONE_DAY_KEY,
        "CAST(array_contains(other_days, gas_day) AS INT) AS coverable_days",
    )
    return merge_consecutive_days(
        missing_days, ["zone"], {"coverable_days": F.sum}
    ).select(
        "zone",
        col("first_day").alias("gap_from"),
        col("last_day").alias("gap_to"),
        day_count("first_day", "last_day").alias("days"),
        col("coverable_days").cast("int"),
    )


def forecast_accuracy(feed: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of each provisional series against the final series, per zone."""
    final_factor = F.max(when(is_series(FINAL_SERIES), col("wkr"))).over(
        Window.partitionBy(*ZONE_DAY_KEY)
    )
    errors = series_values(feed).withColumn("error", col("wkr") - final_factor)
    return (
        errors.where(~is_series(FINAL_SERIES) & isnotnull("error"))
        .groupBy("zone", "kind", "slot")
        .agg(
            expr("count(*) AS days"),
            expr("round(avg(error), 9) AS bias"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def compute_revision_stats(feed: DataFrame) -> DataFrame:
    """Summarize revisions per zone, day and series: count, first and last value, largest step and last change time."""
    revisions = with_lead_and_position(
        filter_valid_publications(feed).where("wkr IS NOT NULL"),
        SERIES_DAY_KEY,
        ["issued_at"],
        collapse=lambda df: df.groupBy(*SERIES_DAY_KEY, "issued_at").agg(
            F.max("wkr").alias("wkr")
        ),
        peek=("issued_at", "wkr"),
    )
    return revisions.groupBy(*SERIES_DAY_KEY).agg(
        expr("count(*) AS revisions"),
        expr("min_by(wkr, issued_at) AS first_wkr"),
        expr("max_by(wkr, issued_at) AS last_wkr"),
        expr("max(abs(following.wkr - wkr)) AS largest_step"),
        expr(
            "coalesce(max(IF(following.wkr != wkr, following.issued_at, NULL)), min(issued_at)) AS settled_at"
        ),
    )
