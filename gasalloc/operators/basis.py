"""Lookup tables for converting annual volumes into daily volumes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, struct, when

from gasalloc.execution import CheckpointedTable, pin, repartition_by_keys
from gasalloc.functions.days import day_mask, month_label
from gasalloc.functions.volumes import NEUTRAL_FACTOR, daily_share, total
from gasalloc.operators.intervals import fill_missing_days, merge_consecutive_days
from gasalloc.operators.weather import ZONE_DAY_KEY
from gasalloc.periods import Period

# Sentinel rate zone for rows without a weather factor. Real zone codes are never empty.
NO_WEATHER = ""

# Maximum number of tied factors to expand within the task that processes the point-day.
MAX_INLINE_TIES = 32

# Rate table metrics and the SQL function that aggregates each over a date range.
RATE_AGGREGATIONS = {
    "row_count": "sum",
    "priced_rows": "sum",
    "k": "sum",
    "k_no_wkr": "sum",
    "days": "bit_or",
    "anomalous_days": "bit_or",
}


def mean_factors(factors: DataFrame) -> DataFrame:
    """Average the factors per zone and day, weighted by ``factor_rows``.

    Volumes are linear in the factor, so tied factors can be replaced by their mean.
    """
    weighted_mean = expr("sum(wkr * factor_rows) / sum(factor_rows) AS wkr")
    return factors.groupBy(*ZONE_DAY_KEY).agg(weighted_mean, total("factor_rows"))


def profile_coverage(profiles: DataFrame) -> DataFrame:
    """Return the contiguous date ranges (``first_day`` to ``last_day``) of each ``covered_profile``."""
    return merge_consecutive_days(
        profiles.selectExpr("profile AS covered_profile", "gas_day"),
        ["covered_profile"],
    )


@dataclass(frozen=True)
class AllocationBasis:
    """Physical station zones, daily profiles and daily factors with row counts, computed once per window.

    ``publications`` holds the source feed rows for the factors, with row counts, excluding gap-filled days.
    """

    window: Period
    zones: CheckpointedTable
    profiles: CheckpointedTable
    factors: CheckpointedTable | None = None
    publications: DataFrame | None = None

    @cached_property
    def ties(self) -> Row:
        """Maximum tied factors on any day (``most``) and typical in-task fan-out per point-day (``usual``)."""
        fanout_sql = f"try_divide(sum(least(factor_rows, {MAX_INLINE_TIES})), approx_count_distinct(zone)) / {self.window.days}"
        return self.factors.rows.selectExpr(
            "greatest(max(factor_rows), 1) most", f"greatest({fanout_sql}, 1) usual"
        ).first()

    def attach_rate_zone(self, zoned_df: DataFrame) -> DataFrame:
        """Add the ``rate_zone`` join key: the row's zone if it has factors, otherwise ``NO_WEATHER``."""
        zones_with_factors = self.factors.for_join(
            lambda df: df.selectExpr("zone", "zone AS rate_zone").distinct()
        )
        return zoned_df.join(zones_with_factors, "zone", "left").fillna(
            {"rate_zone": NO_WEATHER}
        )

    def daily_rates(self) -> DataFrame:
        """Compute the rates for a single registry row by profile, ``rate_zone`` and day.

        ``row_count`` counts its allocation rows and ``priced_rows`` counts those with a share; ``k`` and
        ``k_no_wkr`` are sums over the latter. The result has profiles x zones x days rows, regardless of
        the size of the registry or the feed.
        """
        is_complete = "c_wkr IS NOT NULL AND c_const IS NOT NULL"
        profile_days = (
            self.profiles.rows.where("profile IS NOT NULL")
            .groupBy("profile", "gas_day")
            .agg(
                expr("count(*) AS profile_rows"),
                expr(f"count_if({is_complete}) AS complete_rows"),
                expr(f"sum(IF({is_complete}, c_wkr, NULL)) AS c_wkr"),
                expr(f"sum(IF({is_complete}, c_const, NULL)) AS c_const"),
            )
        )
        # Duplicate each profile day: one copy joins to every zone for that day, the other stays unmatched.
        factors = self.factors.for_join(
            lambda df: mean_factors(df).selectExpr("*", "true AS has_weather")
        )
        estimated_zone_count = self.factors.count // self.window.days + 1
        return (
            fill_missing_days(
                repartition_by_keys(profile_days, ["profile"], estimated_zone_count),
                ["profile"],
                self.window,
            )
            .selectExpr("*", "explode(array(true, false)) AS has_weather")
            .join(factors, ["gas_day", "has_weather"], "left")
            .where("zone IS NOT NULL OR NOT has_weather")
            .select(
                "profile",
                expr(f"coalesce(zone, '{NO_WEATHER}') AS rate_zone"),
                "gas_day",
                expr(
                    "coalesce(profile_rows, 0) * coalesce(factor_rows, 1) AS row_count"
                ),
                expr("coalesce(complete_rows * factor_rows, 0) AS priced_rows"),
                (daily_share(col("wkr")) * col("factor_rows")).alias("k"),
                (daily_share(NEUTRAL_FACTOR) * col("factor_rows")).alias("k_no_wkr"),
            )
        )

    @cached_property
    def rate_table(self) -> CheckpointedTable:
        """Daily and cumulative rates for each ``anchor`` day.

        ``on_day`` covers the day itself, ``up_to`` is month-to-date and ``onward`` runs to the
        end of the month. Storing both directions avoids subtracting running totals, where a
        single outlier factor would cause precision loss on other days.
        """
        current_day_mask = day_mask("gas_day", "gas_day")
        rates = self.daily_rates().withColumns(
            {
                "month": month_label(),
                "days": when(expr("row_count > 0"), current_day_mask).otherwise(0),
                "anomalous_days": when(
                    expr("row_count > priced_rows"), current_day_mask
                ).otherwise(0),
            }
        )
        return pin(
            rates.select(
                "profile",
                "rate_zone",
                col("gas_day").alias("anchor"),
                struct(*RATE_AGGREGATIONS).alias("on_day"),
                _running_rates("ASC").alias("up_to"),
                _running_rates("DESC").alias("onward"),
            )
        )


def _running_rates(direction: str) -> Column:
    window_spec = f"PARTITION BY profile, rate_zone, month ORDER BY gas_day {direction} ROWS UNBOUNDED PRECEDING"
    fields = ", ".join(
        f"'{name}', {agg_fn}({name}) OVER ({window_spec})"
        for name, agg_fn in RATE_AGGREGATIONS.items()
    )
    return expr(f"named_struct({fields})")
