"""Data quality reports on invalid and redundant registry rows."""

from __future__ import annotations

from datetime import date, timedelta

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from gasalloc.execution import prepare_lookup, pin, materialize_to_parquet
from gasalloc.functions.codes import TREATMENT_GROUPS, has_point_id
from gasalloc.functions.days import day_count
from gasalloc.functions.volumes import is_usable_volume, total
from gasalloc.operators.basis import profile_coverage
from gasalloc.operators.intervals import (
    active_in_period,
    filter_window,
    merge_intervals,
    find_overlap_periods,
    point_timelines,
    split_by_month,
)
from gasalloc.operators.medians import exact_medians
from gasalloc.operators.registry import FALLBACK, PRIMARY
from gasalloc.periods import Period
from gasalloc.sources.readers import POINT_ATTRIBUTES, REGISTRY_COLUMNS

# Scale factor from median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_TO_SIGMA = 1.4826


def _union_registries(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    return primary.withColumn("source", lit(PRIMARY)).unionByName(
        fallback.withColumn("source", lit(FALLBACK))
    )


def with_registry_row_count(
    df: DataFrame, points: DataFrame, join_key: str
) -> DataFrame:
    """Add ``registry_rows``, the number of registry rows that match each row on ``join_key``."""
    counts = points.groupBy(join_key).agg(expr("count(*) AS registry_rows"))
    return df.join(counts, join_key, "left").fillna({"registry_rows": 0})


def audit_fields(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Count duplicate rows and rows with missing or invalid fields, per registry and seller."""
    defects = {
        "no_point_id": ~has_point_id(),
        "no_station": expr("station IS NULL"),
        "odd_treatment": ~col("treatment").isin(*TREATMENT_GROUPS),
        "no_volume": expr("annual_volume IS NULL"),
        "low_volume": expr("annual_volume <= 0"),
        "bad_validity": expr("(valid_from <= valid_to) IS NOT TRUE"),
    }
    distinct_rows = (
        _union_registries(primary, fallback)
        .groupBy("source", *REGISTRY_COLUMNS)
        .agg(expr("count(*) AS row_count"))
    )
    return distinct_rows.groupBy("source", "vat_id").agg(
        total("row_count"),
        *(
            F.sum(when(defect, col("row_count")).otherwise(0)).alias(name)
            for name, defect in defects.items()
        ),
        expr("sum(row_count - 1) AS repeats"),
    )


def check_annual_profiles(
    profiles: DataFrame, points: DataFrame, year: Period, tolerance: float = 0.01
) -> DataFrame:
    """Check that each profile covers the year exactly once and sums to 100 percent, and count its registry rows."""
    daily_stats = (
        filter_window(profiles, year)
        .where("profile IS NOT NULL")
        .groupBy("profile", "gas_day")
        .agg(
            expr("count(*) AS day_rows"),
            expr("count_if(c_wkr + c_const IS NULL) AS null_rows"),
            expr("sum(c_wkr + c_const) AS total_percent"),
        )
    )
    checks = daily_stats.groupBy("profile").agg(
        expr(f"{year.days} - count(*) AS missing_days"),
        expr("count_if(day_rows > 1) AS repeated_days"),
        total("null_rows"),
        total("total_percent"),
    )
    is_valid = expr("missing_days + repeated_days + null_rows = 0") & (
        expr("abs(total_percent - 100)") <= tolerance
    )
    return with_registry_row_count(
        checks.withColumn("sound", is_valid), points, "profile"
    )


def find_unallocated_points(
    points: DataFrame,
    profiles: DataFrame,
    window: Period,
    columns: Sequence[str] = REGISTRY_COLUMNS,
) -> DataFrame:
    """Return ``columns`` and a ``reason`` for each registry row that a run silently drops."""
    is_allocated = expr(
        "profile = covered_profile AND valid_from <= valid_to AND first_day <= valid_to AND last_day >= valid_from"
    )
    reason = expr("""CASE WHEN valid_from IS NULL OR valid_to IS NULL THEN 'no_validity'
                WHEN valid_from > valid_to THEN 'reversed'
                WHEN profile IS NULL THEN 'no_profile'
                WHEN known IS NULL THEN 'unknown_profile'
                ELSE 'no_profile_days' END AS reason""")
    return (
        points.where(
            expr("(valid_from <= valid_to) IS NOT TRUE")
            | window.touched_by("valid_from", "valid_to")
        )
        .join(
            prepare_lookup(profile_coverage(filter_window(profiles, window))),
            is_allocated,
            "left_anti",
        )
        .join(
            prepare_lookup(profiles.selectExpr("profile", "true AS known").distinct()),
            "profile",
            "left",
        )
        .select(*columns, reason)
    )


def find_volume_outliers(
    points: DataFrame, threshold: float = 3.5, min_rows: int = 20
) -> DataFrame:
    """Find annual volume outliers within each profile, using a robust z-score of the log volume."""
    usable_rows = points.where(isnotnull("profile") & is_usable_volume())
    weighted = usable_rows.groupBy("profile", "annual_volume").agg(
        expr("count(*) AS weight")
    )
    log_values = materialize_to_parquet(
        weighted.selectExpr("profile", "ln(annual_volume) AS value", "weight"),
        "volumes",
    )

    medians = exact_medians(log_values, "profile").where(
        col("total_weight") >= min_rows
    )
    centres = pin(medians.selectExpr("profile", "median AS centre"))
    deviations = log_values.join(centres.for_join(), "profile").selectExpr(
        "profile", "abs(value - centre) AS value", "weight"
    )
    mads = (
        exact_medians(deviations, "profile")
        .where("median > 0")
        .selectExpr("profile", "median AS deviation")
    )

    scored = usable_rows.join(
        prepare_lookup(mads.join(centres.for_join(), "profile")), "profile"
    ).selectExpr(
        "point_id",
        "vat_id",
        "profile",
        "valid_from",
        "annual_volume",
        "exp(centre) AS typical_volume",
        f"(ln(annual_volume) - centre) / ({_MAD_TO_SIGMA} * deviation) AS score",
    )
    return scored.where(F.abs("score") > threshold)


def monthly_pieces(points: DataFrame, window: Period) -> DataFrame:
    """Split each registry row into one row per month of the window in which it is valid."""
    start = f"greatest(valid_from, DATE '{window.start}')"
    end = f"least(valid_to, DATE '{window.end}')"
    with_month_count = (
        active_in_period(points, window)
        .where("valid_from <= valid_to")
        .withColumn(
            "months_touched",
            expr(
                f"12 * (year({end}) - year({start})) + month({end}) - month({start}) + 1"
            ),
        )
    )
    return split_by_month(with_month_count, window.months()).select(
        "point_id",
        "vat_id",
        "valid_from",
        "valid_to",
        "month",
        "piece_from",
        "piece_to",
        day_count("piece_from", "piece_to").alias("days"),
        "months_touched",
    )


def overlaps(points: DataFrame) -> DataFrame:
    """Find the periods in which a point has more than one valid row."""
    return find_overlap_periods(point_timelines(points), ["point_id"])


def find_validity_gaps(points: DataFrame) -> DataFrame:
    """Find gaps between a point's validity intervals, with the sellers before and after each gap."""
    starts = (
        point_timelines(points)
        .groupBy("point_id", "valid_from")
        .agg(
            expr("max(struct(valid_to, vat_id)) AS ending"),
            expr("max(vat_id) AS vat_after"),
        )
    )
    preceding_rows = (
        Window.partitionBy("point_id")
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        starts.withColumn("reach", F.max("ending").over(preceding_rows))
        .where("datediff(valid_from, reach.valid_to) > 1")
        .selectExpr(
            "point_id",
            "reach.valid_to + 1 AS gap_from",
            "valid_from - 1 AS gap_to",
            "datediff(valid_from, reach.valid_to) - 1 AS days",
            "reach.vat_id AS vat_before",
            "vat_after",
        )
    )


def merge_validity_intervals(points: DataFrame) -> DataFrame:
    """Merge a point's duplicate, overlapping and adjacent rows that have identical attributes."""
    timelines = point_timelines(points).withColumn("merged_rows", lit(1))
    return merge_intervals(
        timelines, ["point_id", *POINT_ATTRIBUTES], folds={"merged_rows": F.sum}
    )


def find_timeline_exclusions(points: DataFrame) -> DataFrame:
    """Return rows excluded from :func:`merge_validity_intervals` and other per-point reports, with a ``reason``."""
    reason = (
        when(~has_point_id(), "no_point_id")
        .when(expr("valid_from IS NULL OR valid_to IS NULL"), "no_validity")
        .when(expr("valid_from > valid_to"), "reversed")
    )
    return points.select(*REGISTRY_COLUMNS, reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def reconcile_registries(
    primary: DataFrame, fallback: DataFrame, cutover: date
) -> DataFrame:
    """Compare each point in the primary registry on ``cutover`` with the fallback registry on the previous day.

    A registry has multiple versions of a point if and only if its min and max versions differ, so two
    aggregates per registry are sufficient regardless of how many rows the point has.
    """
    prev_day = cutover - timedelta(days=1)
    active_rows = _union_registries(
        active_in_period(primary, Period(cutover, cutover)),
        active_in_period(fallback, Period(prev_day, prev_day)),
    )
    min_max_exprs = (
        expr(
            f"{agg_func}(version) FILTER (WHERE source = '{source}') AS {source}_{agg_func}"
        )
        for source in (PRIMARY, FALLBACK)
        for agg_func in ("min", "max")
    )
    versions = active_rows.where(has_point_id()).withColumn(
        "version", struct(*POINT_ATTRIBUTES)
    )
    version_bounds = versions.groupBy("point_id").agg(*min_max_exprs)
    status = expr("""CASE WHEN primary_min IS NULL THEN 'only_fallback'
                WHEN fallback_min IS NULL THEN 'only_primary'
                WHEN primary_min != primary_max OR fallback_min != fallback_max THEN 'ambiguous'
                WHEN primary_min = fallback_min THEN 'same'
                ELSE 'changed' END""")
    diff_exprs = ", ".join(
        f"IF(primary_min.{name} <=> fallback_min.{name}, NULL, '{name}')"
        for name in POINT_ATTRIBUTES
    )
    return version_bounds.withColumn("status", status).selectExpr(
        "point_id",
        "status",
        f"IF(status = 'changed', concat_ws(',', {diff_exprs}), NULL) AS changed_fields",
    )
