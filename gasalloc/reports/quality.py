"""Data quality reports for an allocation: control totals, missing volumes and duplicates."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    least,
    when,
)

from gasalloc.execution import prepare_lookup, pin, repartition_by_keys
from gasalloc.functions.codes import ALL, has_point_id, treatment_group
from gasalloc.functions.days import day_count, day_mask
from gasalloc.functions.volumes import daily_volume, settled, total
from gasalloc.operators import aggregates
from gasalloc.operators.allocation import (
    DETAIL_SEGMENT,
    Allocation,
    counted_days,
    pool,
    with_treatment_bucket,
)
from gasalloc.operators.anomalies import anomalous_months
from gasalloc.operators.intervals import (
    clip_to_window,
    merge_consecutive_days,
    merge_intervals,
    split_by_month,
)
from gasalloc.operators.registry import FALLBACK, PRIMARY
from gasalloc.operators.segments import union_and_sum_by_key
from gasalloc.operators.skew import expand_by_key, skew_join
from gasalloc.periods import Period


def count_by_segment(allocation: Allocation) -> DataFrame:
    """Count rows and distinct points per detail file, with a grand total across all files."""
    rollup_keys = [f"'{ALL}' AS {name}" for name in DETAIL_SEGMENT]
    segment_rows = with_treatment_bucket(allocation.months()).selectExpr(
        f"inline(array(struct({', '.join(DETAIL_SEGMENT)}), struct({', '.join(rollup_keys)})))",
        "point_id",
        "row_count",
    )
    placeholder = allocation.points.sparkSession.range(1, numPartitions=1).selectExpr(
        *rollup_keys
    )
    return (
        segment_rows.unionByName(placeholder, allowMissingColumns=True)
        .groupBy(*DETAIL_SEGMENT)
        .agg(total("row_count"), count_distinct("point_id").alias("points"))
    )


def null_counts(allocation: Allocation) -> DataFrame:
    """Count total rows, null factors and null volumes by month and company."""
    return (
        allocation.months()
        .groupBy("month", "company")
        .agg(
            total("row_count"),
            F.sum("null_wkr_rows").alias("null_wkr"),
            F.sum("anomaly_rows").alias("null_smc"),
        )
    )


def control_totals(
    allocation: Allocation, fallback_months: Collection[Period] = ()
) -> DataFrame:
    """Compute control totals per detail file, with monthly subtotals under company and bucket ``ALL``.

    ``source`` identifies the month's registry. An anomalous point counts once per output row, with the mean annual
    volume of its anomalous days. Only anomalous rows keep their point ID, so all others are aggregated map-side.
    """
    rollup = f"'{ALL}' AS company, '{ALL}' AS bucket"
    segment_rows = with_treatment_bucket(allocation.months()).selectExpr(
        "month",
        f"inline(array(struct(company, bucket), struct({rollup})))",
        "IF(anomaly_rows > 0, point_id, NULL) AS point_id",
        "row_count",
        "null_wkr_rows AS null_wkr",
        "anomaly_rows AS null_smc",
        "smc",
        "IF(anomaly_rows > 0, annual_volume, NULL) AS annual_volume",
    )
    month_keys = ", ".join(
        f"struct('{period.month}' AS month, {rollup})"
        for period in allocation.window.months()
    )
    placeholders = allocation.points.sparkSession.range(1, numPartitions=1).selectExpr(
        f"inline(array({month_keys}))"
    )
    sums = [total(name) for name in ("row_count", "null_wkr", "null_smc", "smc")]
    mean_volume = "sum(annual_volume * null_smc) / sum(IF(annual_volume IS NULL, NULL, null_smc)) AS anomalous_volume"
    source = when(
        col("month").isin([period.month for period in fallback_months]), FALLBACK
    ).otherwise(PRIMARY)
    return (
        segment_rows.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*DETAIL_SEGMENT, "point_id")
        .agg(*sums, expr(mean_volume))
        .groupBy(*DETAIL_SEGMENT)
        .agg(
            source.alias("source"),
            *sums,
            expr("count(point_id) AS anomalous_points"),
            total("anomalous_volume"),
        )
    )


def count_anomalies_by_cause(allocation: Allocation, stations: DataFrame) -> DataFrame:
    """Count anomalies by month and root cause, attributing each to the first input check that fails."""
    known_stations = stations.groupBy("station").agg(
        expr("bool_or(station <=> physical_station) AS physical")
    )
    cause = expr("""CASE WHEN station IS NULL THEN 'no_station'
                WHEN physical IS NULL THEN 'unknown_station'
                WHEN NOT physical THEN 'alias_station'
                WHEN zone IS NULL THEN 'no_zone'
                WHEN null_wkr_rows > 0 THEN 'no_weather'
                WHEN annual_volume IS NULL THEN 'no_volume'
                ELSE 'no_coefficient' END AS cause""")
    return (
        anomalous_months(allocation)
        .join(prepare_lookup(known_stations), "station", "left")
        .groupBy("month", cause)
        .agg(total("anomaly_rows"), count_distinct("point_id").alias("points"))
    )


def find_anomaly_episodes(allocation: Allocation) -> DataFrame:
    """Return one row per point and interval of consecutive anomalous days.

    Anomalous days depend only on a row's profile, its zone and whether it has a volume. The intervals
    are computed once and clipped to each row's validity period, which avoids exploding into point-days.
    """
    join_keys = ["profile", "rate_zone", "has_volume"]
    anomalous_days = allocation.basis.daily_rates().selectExpr(
        "profile",
        "rate_zone",
        "gas_day",
        "stack(2, true, row_count - priced_rows, false, row_count) AS (has_volume, rows_per_day)",
    )
    anomaly_intervals = merge_consecutive_days(
        anomalous_days.where("rows_per_day > 0"), [*join_keys, "rows_per_day"]
    )
    clipped_intervals = (
        allocation.where(has_point_id())
        .zoned_points()
        .withColumn("has_volume", isnotnull("annual_volume"))
        .join(prepare_lookup(anomaly_intervals), join_keys)
        .withColumn("episode_from", greatest("valid_from", "first_day"))
        .withColumn("episode_to", least("valid_to", "last_day"))
        .where("episode_from <= episode_to")
        .withColumn(
            "anomaly_rows",
            day_count("episode_from", "episode_to") * col("rows_per_day"),
        )
    )
    aggregations = {"anomaly_rows": F.sum, "annual_volume": F.max}
    return merge_intervals(
        clipped_intervals, ["point_id"], "episode_from", "episode_to", aggregations
    ).select(
        "point_id",
        "episode_from",
        "episode_to",
        day_count("episode_from", "episode_to").alias("days"),
        *aggregations,
        (col("episode_to") == allocation.window.end).alias("still_open"),
    )


def multiplied_allocations(allocation: Allocation) -> DataFrame:
    """Count the points allocated more than once on each day, and sum the excess volume.

    Only points with overlapping registry rows need to be processed individually. The others can only be
    duplicated by join fan-out on station, profile or weather, so they are evaluated in pre-aggregated pools.
    """
    points = clip_to_window(
        allocation.points.where(has_point_id() & isnotnull("annual_volume")),
        allocation.window,
    )
    overlapping = (
        split_by_month(points, allocation.window.months())
        .withColumn("days", day_mask("piece_from", "piece_to"))
        .groupBy("point_id", "month")
        .agg(expr("sum(bit_count(days)) > bit_count(bit_or(days)) AS overlaps"))
        .where("overlaps")
    )
    overlapping = pin(overlapping.select("point_id").distinct())

    def count_duplicates(pools: DataFrame, group_keys: list[str]) -> DataFrame:
        allocated = counted_days(pools, allocation.basis).where("smc IS NOT NULL")
        max_volume = F.max(
            greatest(
                daily_volume(col("k"), "lowest"), daily_volume(col("k"), "highest")
            )
        )
        copies = expr("sum(factor_rows * (point_rows DIV points))")
        excess = when(
            copies > 1, expr("sum(smc * factor_rows)") - max_volume
        ).otherwise(0)
        counts = allocated.groupBy(*group_keys, "points", "gas_day").agg(
            copies.alias("copies"), excess.alias("excess_smc")
        )
        return counts.drop(*group_keys)

    # Pool by the sign of the volume so that the same duplicate is the largest for every point in a pool.
    keys = ["station", "profile"]
    num_days = allocation.window.days
    disjoint = skew_join(points, overlapping, ["point_id"], "left_anti").selectExpr(
        "*", "annual_volume < 0 AS negative"
    )
    shared_pools = pool(disjoint, [*keys, "negative"]).selectExpr(
        "*",
        "point_rows AS points",
        "annual_volume AS lowest",
        "annual_volume AS highest",
    )
    agg_exprs = (
        expr("min(annual_volume) AS lowest"),
        expr("max(annual_volume) AS highest"),
        expr("1L AS points"),
    )
    point_pools = pool(
        skew_join(points, overlapping, ["point_id"], "left_semi"),
        ["point_id", *keys],
        *agg_exprs,
    )
    return (
        count_duplicates(
            repartition_by_keys(shared_pools, keys, num_days),
            [*keys, "negative", "valid_from", "valid_to"],
        )
        .unionByName(
            expand_by_key(
                point_pools,
                "point_id",
                num_days,
                lambda df: count_duplicates(df, ["point_id"]),
            )
        )
        .groupBy("gas_day")
        .agg(
            expr("sum(points) AS point_days"),
            expr("sum(IF(copies > 1, points, 0)) AS multiplied_point_days"),
            expr("sum((copies - 1) * points) AS extra_rows"),
            settled(F.sum("excess_smc")).alias("excess_smc"),
        )
    )


def reconcile_allocation(allocation: Allocation) -> DataFrame:
    """Run :func:`reconcile_outputs` without writing outputs. Detail is expanded per row; aggregates use pools."""
    return reconcile_outputs(
        allocation.counted_days().withColumn("smc", expr("smc * factor_rows")),
        aggregates.aggregate_by_company(allocation),
        aggregates.aggregate_by_station(allocation),
        aggregates.aggregate_by_seller_profile(allocation),
    )


def reconcile_outputs(
    detail: DataFrame,
    by_company: DataFrame,
    by_station: DataFrame,
    by_seller_profile: DataFrame,
) -> DataFrame:
    """Compare the detail volume with each aggregate per company and day, and flag whether they match.

    The company aggregate excludes unknown treatments, so their volume is accounted for separately.
    """
    unknown_treatment = when(treatment_group().isNull(), col("smc")).alias(
        "unknown_treatment_smc"
    )
    group_keys = ["company", "gas_day"]
    totals = union_and_sum_by_key(
        group_keys,
        detail.select(*group_keys, col("smc").alias("detail_smc"), unknown_treatment),
        by_company.selectExpr(*group_keys, "smc AS company_smc"),
        by_station.selectExpr(*group_keys, "smc AS station_smc"),
        by_seller_profile.selectExpr(*group_keys, "smc AS seller_smc"),
    )
    is_balanced = " AND ".join(
        f"abs({volume} - detail_smc) - 1e-6 * abs(detail_smc) <= 1e-3"
        for volume in (
            "company_smc + unknown_treatment_smc",
            "station_smc",
            "seller_smc",
        )
    )
    return totals.selectExpr(
        *group_keys,
        "detail_smc",
        "company_smc",
        "station_smc",
        "seller_smc",
        "unknown_treatment_smc",
        f"{is_balanced} AS balanced",
    )


def compute_recoverable_alias_volumes(
    allocation: Allocation, aliases: DataFrame
) -> DataFrame:
    """Compute the volume that points on alias stations would be allocated in their physical station's zone."""
    resolved = pin(
        aliases.where("status = 'resolved'").select(
            "station", "physical_station", "zone"
        )
    )
    alias_points = allocation.points.join(resolved.for_join(), "station", "left_semi")
    return (
        allocation.of(alias_points)
        .on_basis(zones=resolved)
        .months()
        .groupBy("physical_station", "company", "month")
        .agg(
            expr("sum(priced_rows) AS recovered_rows"),
            expr("sum(anomaly_rows) AS still_anomalous"),
            expr("count(DISTINCT point_id) AS points"),
            expr("coalesce(sum(smc), 0) AS recovered_smc"),
        )
    )
