"""Reports that validate the registry against meter readings."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    datediff,
    expr,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)

from gasalloc.execution import pin
from gasalloc.functions.codes import has_point_id
from gasalloc.operators.allocation import Allocation
from gasalloc.operators.intervals import point_timelines
from gasalloc.operators.readings import comparable_intervals
from gasalloc.operators.skew import expand_by_key
from gasalloc.periods import Period

# Maximum days without a reading per metering class: the expected reading interval plus a grace period.
MAX_READING_AGE_DAYS = {"G": 7, "M": 45, "Y": 400}


def find_overdue_readings(
    points: DataFrame,
    readings: DataFrame,
    as_of: date,
    max_ages: Mapping[str, int] = MAX_READING_AGE_DAYS,
) -> DataFrame:
    """Find points supplied on ``as_of`` whose last valid reading is older than their metering class allows.

    If several rows are valid that day, the lowest age limit applies. For a point that was never read,
    the age is measured from its first day in the registry. A class without a limit is never overdue.
    """
    max_age = try_element_at(
        create_map(*map(lit, chain.from_iterable(max_ages.items()))), col("treatment")
    )
    requires_reading = (
        Period(as_of, as_of).touched_by("valid_from", "valid_to") & max_age.isNotNull()
    )
    requirement = when(
        requires_reading, struct(max_age.alias("term"), "treatment", "vat_id")
    ).alias("duty")
    valid_readings = readings.where(
        isnull("rejection") & (col("gas_day") <= as_of)
    ).select("point_id", "gas_day")
    return (
        point_timelines(points)
        .select("point_id", "valid_from", requirement)
        .unionByName(valid_readings, allowMissingColumns=True)
        .groupBy("point_id")
        .agg(
            expr("min(duty) AS duty"),
            expr("min(valid_from) AS since"),
            expr("max(gas_day) AS last_read"),
        )
        .withColumn(
            "days_overdue",
            datediff(lit(as_of), coalesce("last_read", "since")) - col("duty.term"),
        )
        .where("days_overdue > 0")
        .select(
            "point_id", "duty.vat_id", "duty.treatment", "last_read", "days_overdue"
        )
    )


def evaluate_profile_fits(
    allocation: Allocation, intervals: DataFrame, min_intervals: int = 4
) -> DataFrame:
    """Compare the registered and best-fitting profiles of each point with at least ``min_intervals`` usable intervals.

    Each profile's shares, weather-adjusted for the point's zone, are scaled to the measured volumes by least
    squares. The error is the residual norm relative to those volumes: 0 is a perfect fit. A profile must cover
    at least one day of every interval; missing days are imputed with its mean share over that interval.
    The point's latest registry row is used. Intervals adjacent to a decreasing meter total are excluded,
    because the shared reading may be the incorrect one.
    """
    latest = expr(
        "max(struct(valid_to, valid_from, rate_zone, profile AS registered_profile)) AS latest"
    )
    registered = (
        allocation.where(has_point_id()).zoned_points().groupBy("point_id").agg(latest)
    )
    by_day = "OVER (PARTITION BY point_id ORDER BY interval_from)"
    flagged = intervals.withColumn(
        "doubtful",
        expr(f"'backwards' IN (lag(status) {by_day}, lead(status) {by_day})"),
    )
    usable_intervals = comparable_intervals(flagged, allocation.window).where(
        "doubtful IS NOT TRUE"
    )
    with_counts = usable_intervals.withColumn(
        "intervals", count("*").over(Window.partitionBy("point_id"))
    )
    point_intervals = with_counts.where(col("intervals") >= min_intervals).join(
        registered, "point_id"
    )

    # Compute each interval's share as a difference of cumulative sums to avoid exploding it into daily rows.
    cumulative_window = "OVER (PARTITION BY profile, rate_zone ORDER BY gas_day)"
    daily_shares = allocation.basis.daily_rates().selectExpr(
        "*",
        "coalesce(try_divide(k, priced_rows), 0) AS share",
        "int(priced_rows > 0) AS known",
    )
    cumulative_sums = (
        f"sum({name}) {cumulative_window} AS {name}_total"
        for name in ("share", "known")
    )
    totals = pin(
        daily_shares.selectExpr(
            "profile", "rate_zone", "gas_day", "share", "known", *cumulative_sums
        )
    )
    ends = "gas_day AS interval_to", "share_total", "known_total"
    starts = (
        "gas_day AS interval_from",
        "share_total - share AS share_before",
        "known_total - known AS known_before",
    )

    def select_totals(columns: tuple[str, ...]) -> DataFrame:
        return totals.for_join(
            lambda df: df.selectExpr("profile", "rate_zone", *columns)
        )

    def fit_profiles(df: DataFrame) -> DataFrame:
        r_squared = "try_divide(pow(sum(measured_smc * share), 2), sum(pow(measured_smc, 2)) * sum(pow(share, 2)))"
        return (
            df.select("*", "latest.rate_zone", "latest.registered_profile")
            .join(select_totals(ends), ["rate_zone", "interval_to"])
            .join(select_totals(starts), ["profile", "rate_zone", "interval_from"])
            .withColumn(
                "share",
                expr(
                    "try_divide((share_total - share_before) * days, known_total - known_before)"
                ),
            )
            .groupBy("point_id", "intervals", "registered_profile", "profile")
            .agg(
                expr(
                    f"IF(count(share) = intervals, round(sqrt(abs(1 - {r_squared})), 6), NULL) AS error"
                )
            )
            .where("error IS NOT NULL")
            .groupBy("point_id", "intervals", "registered_profile")
            .agg(
                expr(
                    "max(IF(profile = registered_profile, error, NULL)) AS registered_error"
                ),
                expr(
                    "min(struct(error, NOT profile <=> registered_profile, profile)).profile AS best_profile"
                ),
                expr("min(error) AS best_error"),
            )
        )

    estimated_profile_count = (
        allocation.basis.profiles.count // allocation.window.days + 1
    )
    return expand_by_key(
        point_intervals, "point_id", estimated_profile_count, fit_profiles
    )
