"""Deterministic registry sampling. Selection uses content hashes, so retries and row order do not matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    row_number,
    sha2,
    trunc,
    when,
    xxhash64,
)

from gasalloc.execution import prepare_lookup, pin, materialize_to_parquet
from gasalloc.functions.codes import has_point_id
from gasalloc.functions.days import day_count
from gasalloc.functions.volumes import is_finite, total
from gasalloc.operators.allocation import Allocation, with_treatment_bucket
from gasalloc.operators.basis import profile_coverage
from gasalloc.operators.intervals import clip_to_window

# Expected sample size as a fraction of the budget; at 10,000 rows the margin is ten standard deviations.
_BUDGET_MARGIN = 0.9
# Fraction of a stratum's sample that is drawn uniformly, so that zero-volume rows can be sampled too.
_UNIFORM_SHARE = 0.1
_HASH_RANGES = 1024
_SAMPLING_UNIT_COLUMNS = [
    "point_id",
    "company",
    "station",
    "profile",
    "annual_volume",
    "valid_from",
    "valid_to",
]
_STRATUM_KEY = ["company", "first_month", "last_month"]


def audit_sample(allocation: Allocation, points_per_stratum: int) -> DataFrame:
    """Sample the points with the smallest SHA-256 digests per company and bucket, with volume and weight."""
    stratum_key = ["company", "bucket"]
    months = with_treatment_bucket(allocation.where(has_point_id()).months())
    points = materialize_to_parquet(
        months.groupBy(*stratum_key, "point_id").agg(total("smc")), "audit"
    )
    # Spark keeps only the top-ranked rows of each task before this window's shuffle.
    by_digest = Window.partitionBy(*stratum_key).orderBy(sha2("point_id", 256))
    sampled = points.withColumn("draw", row_number().over(by_digest)).where(
        col("draw") <= points_per_stratum
    )
    weights = points.groupBy(*stratum_key).agg(
        expr(f"count(*) / least(count(*), {points_per_stratum}) AS weight")
    )
    return sampled.join(weights, stratum_key).drop("draw")


def estimate_company_volumes(allocation: Allocation, budget: int) -> DataFrame:
    """Estimate each company's monthly volume by allocating at most ``budget`` registry rows.

    Annual volumes are heavy-tailed, so a row's inclusion probability scales with its volume times its valid days,
    and the largest rows are always included. Companies share the budget equally, because each is evaluated
    on its own relative error. Weights are calibrated so that a stratum's sample reproduces its known
    volume-days; the only remaining sampling error comes from the mix of profiles and weather.

    One pass aggregates totals map-side, and a second samples during the scan. Duplicate rows share a hash and are
    allocated once. A large group of them would be included or excluded together, so totals are kept by hash range:
    a crowded range bypasses the scan filter, and its rows get the combined probability of all their copies.
    """
    candidates = _get_sampling_candidates(allocation)
    range_totals = candidates.groupBy(*_STRATUM_KEY, "lot_range").agg(
        expr("count(*) AS rows"), total("size")
    )
    planned = candidates.join(
        prepare_lookup(_allocate_sample_sizes(range_totals, budget)),
        [*_STRATUM_KEY, "lot_range"],
    )
    prefiltered = planned.where(
        col("crowded") | (col("lot") <= _inclusion_probability("1"))
    )
    sampling_units = prefiltered.groupBy(*prefiltered.columns).agg(
        expr("count(*) AS copies")
    )
    sample = pin(
        sampling_units.withColumn(
            "chance", _inclusion_probability("IF(crowded, copies, 1)")
        ).where("lot <= chance")
    )

    scale = expr(
        """try_divide(max(stratum_size) - sum(IF(chance = 1, coalesce(size * copies, 0), 0)),
                      sum(IF(chance < 1, size * copies / chance, 0))) AS scale"""
    )
    calibration = sample.for_join(lambda df: df.groupBy(*_STRATUM_KEY).agg(scale))
    weighted = sample.rows.join(calibration, _STRATUM_KEY).withColumn(
        "annual_volume",
        expr("annual_volume * copies * IF(chance = 1, 1, coalesce(scale, 1) / chance)"),
    )
    daily_volumes = allocation.of(weighted).pooled("company").where("smc IS NOT NULL")
    return daily_volumes.groupBy("company", "month").agg(
        F.sum("smc").alias("estimated_smc"),
        lit(sample.count).cast("long").alias("sampled_rows"),
    )


def _get_sampling_candidates(allocation: Allocation) -> DataFrame:
    """Return the rows that can yield a volume, with their stratum, ``size`` and ``lot`` (a hash scaled to [0, 1])."""
    basis = allocation.basis
    stations_with_weather = basis.zones.for_join(
        lambda zones: zones.join(basis.factors.for_join(), "zone", "left_semi")
    )
    coverage = basis.profiles.for_join(
        lambda days: profile_coverage(days.dropna(subset=["c_wkr", "c_const"]))
    )
    is_covered = expr(
        "profile = covered_profile AND first_day <= valid_to AND last_day >= valid_from"
    )
    volume_days = F.abs("annual_volume") * day_count("valid_from", "valid_to")
    scaled_hash = xxhash64(*_SAMPLING_UNIT_COLUMNS) / 2.0**64 + 0.5
    return (
        clip_to_window(allocation.points, allocation.window)
        .where("annual_volume IS NOT NULL")
        .join(stations_with_weather, "station", "left_semi")
        .join(coverage, is_covered, "left_semi")
        .select(
            *_SAMPLING_UNIT_COLUMNS,
            trunc("valid_from", "month").alias("first_month"),
            trunc("valid_to", "month").alias("last_month"),
            when(is_finite("annual_volume"), volume_days).alias("size"),
            scaled_hash.alias("lot"),
            floor(scaled_hash * _HASH_RANGES).alias("lot_range"),
        )
    )


def _inclusion_probability(copies_expr: str) -> Column:
    share = f"{1 - _UNIFORM_SHARE} * coalesce(try_divide(size, stratum_size), 1 / rows) + {_UNIFORM_SHARE}D / rows"
    return expr(
        f"IF(draws >= rows OR size IS NULL, 1, least(1, {copies_expr} * draws * ({share})))"
    )


def _allocate_sample_sizes(range_totals: DataFrame, budget: int) -> DataFrame:
    """Return each hash range with a ``crowded`` flag and its stratum's ``rows``, size and sample size (``draws``).

    All rows are sampled if they fit the budget; otherwise sample sizes scale with stratum size, with a floor
    for small strata. The window functions process only one row per company and pair of months.
    """
    strata = range_totals.groupBy(*_STRATUM_KEY).agg(
        total("rows"),
        F.sum("size").alias("stratum_size"),
        expr("collect_list(struct(lot_range, rows)) AS ranges"),
    )
    over_company = "OVER (PARTITION BY company)"
    over_all = "OVER (PARTITION BY rows > 0)"
    size_share = (
        f"coalesce(try_divide(stratum_size, sum(stratum_size) {over_company}), 0)"
    )
    share = f"{1 - 2 * _UNIFORM_SHARE} * {size_share} + {2 * _UNIFORM_SHARE}D / count(*) {over_company}"
    company_budget = (
        f"{_BUDGET_MARGIN * budget} / cardinality(collect_set(company) {over_all})"
    )
    sample_size = expr(
        f"IF(sum(rows) {over_all} <= {budget}, rows, ({share}) * {company_budget})"
    )
    planned = strata.withColumn("draws", sample_size).selectExpr(
        "*", "inline(ranges) AS (lot_range, range_rows)"
    )
    crowded_expr = f"range_rows > 2 * rows / {_HASH_RANGES} + 10 AS crowded"
    return planned.selectExpr(
        *_STRATUM_KEY, "lot_range", "rows", "stratum_size", "draws", crowded_expr
    )
