"""Approximate distinct counts and quantiles computed from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from gasalloc.execution import prepare_lookup
from gasalloc.functions.codes import ALL
from gasalloc.operators.allocation import Allocation
from gasalloc.operators.basis import profile_coverage
from gasalloc.operators.intervals import clip_to_window, filter_window, split_by_month
from gasalloc.periods import Period

# 2^14 registers give a standard error of about 0.8 percent in at most 16 KB.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def point_sketches(points: DataFrame, profiles: DataFrame, window: Period) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the allocated points per seller and month."""
    has_profile_coverage = expr(
        "profile = covered_profile AND first_day <= piece_to AND last_day >= piece_from"
    )
    return (
        split_by_month(clip_to_window(points, window), window.months())
        .join(
            prepare_lookup(profile_coverage(filter_window(profiles, window))),
            has_profile_coverage,
            "left_semi",
        )
        .groupBy("vat_id", "month")
        .agg(hll_sketch_agg("point_id", _HLL_PRECISION).alias("sketch"))
    )


def estimate_distinct_points(sketches: DataFrame) -> DataFrame:
    """Estimate each seller's distinct point count per month and across all months, using only the sketches."""
    return (
        sketches.withColumn("month", explode(array("month", lit(ALL))))
        .groupBy("vat_id", "month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("points"))
    )


def estimate_daily_volume_quantiles(allocation: Allocation) -> DataFrame:
    """Estimate the median and upper quantiles of point-day volumes per profile and month, shuffling only sketches."""
    estimates = percentile_approx("smc", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        allocation.days()
        .where("smc IS NOT NULL")
        .groupBy("profile", "month")
        .agg(
            expr("count(*) AS row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
