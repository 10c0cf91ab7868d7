"""Scenario reports that compare volumes across weather inputs and registries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, expr, when

from gasalloc.execution import CheckpointedTable, prepare_lookup, pin
from gasalloc.functions.codes import has_point_id
from gasalloc.functions.days import month_label
from gasalloc.functions.volumes import NEUTRAL_FACTOR, settled, total
from gasalloc.modes import ALL_SERIES
from gasalloc.operators.allocation import Allocation, volume_for_factor
from gasalloc.operators.basis import mean_factors
from gasalloc.operators.intervals import filter_window
from gasalloc.operators.registry import with_window_validity
from gasalloc.operators.segments import union_and_sum_by_key
from gasalloc.operators.skew import skew_join
from gasalloc.operators.weather import (
    SERIES_DAY_KEY,
    ZONE_DAY_KEY,
    latest_revision_counts,
    distinct_zones,
    select_best,
)


def compute_forecast_imbalance(
    allocation: Allocation,
    forecast_factors: CheckpointedTable,
    final_factors: CheckpointedTable,
) -> DataFrame:
    """Compute forecast and final volumes per seller and month, with the summed daily short and long imbalances."""
    volumes = allocation.loads("vat_id")
    for volume_col, factors in (
        ("smc_forecast", forecast_factors),
        ("smc_final", final_factors),
    ):
        volumes = (
            volumes.join(factors.for_join(mean_factors), ZONE_DAY_KEY, "left")
            .withColumn(volume_col, volume_for_factor("wkr", "factor_rows"))
            .drop("wkr", "factor_rows")
        )
    return (
        volumes.groupBy("vat_id", "gas_day")
        .agg(total("smc_forecast"), total("smc_final"))
        .groupBy("vat_id", month_label().alias("month"))
        .agg(
            total("smc_forecast"),
            total("smc_final"),
            settled(expr("sum(greatest(smc_final - smc_forecast, 0))")).alias(
                "short_smc"
            ),
            settled(expr("sum(greatest(smc_forecast - smc_final, 0))")).alias(
                "long_smc"
            ),
        )
    )


def compute_volumes_by_series(allocation: Allocation, feed: DataFrame) -> DataFrame:
    """Compute each company's daily volume for every weather series in a single pass over the registry.

    ``defaulted_smc`` is the volume computed with the neutral factor because the series had no value.
    """
    feed = filter_window(feed, allocation.window)
    published_factors = (
        latest_revision_counts(feed)
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            expr(
                f"sum(coalesce(wkr, {NEUTRAL_FACTOR}) * factor_rows) / sum(factor_rows) AS wkr"
            ),
            expr("sum(factor_rows) AS factor_rows"),
            expr("sum(IF(wkr IS NULL, factor_rows, 0)) AS defaulted_rows"),
        )
    )
    defaulted_volume = when(
        expr("defaulted_rows > 0"), volume_for_factor(NEUTRAL_FACTOR, "defaulted_rows")
    ).otherwise(0)
    series_structs = ", ".join(
        f"struct('{series.kind}' AS kind, '{series.slot}' AS slot)"
        for series in ALL_SERIES
    )
    return (
        allocation.loads("company")
        .where("weather_load IS NOT NULL")
        .join(prepare_lookup(distinct_zones(feed)), "zone")
        .selectExpr("*", f"inline(array({series_structs}))")
        .join(published_factors, SERIES_DAY_KEY, "left")
        .fillna({"wkr": NEUTRAL_FACTOR, "factor_rows": 1, "defaulted_rows": 1})
        .groupBy("kind", "slot", "company", "gas_day")
        .agg(
            F.sum(volume_for_factor("wkr", "factor_rows")).alias("smc"),
            F.sum(defaulted_volume).alias("defaulted_smc"),
        )
    )


def compare_measured_to_published(
    allocation: Allocation,
    stations: DataFrame,
    feed: DataFrame,
    measurements: DataFrame,
) -> DataFrame:
    """Compare volumes from the zone's best factor and the observatory's factor, per station, zone and month.

    Only days with both a published and a measured value are included, so the neutral default never
    shows up as a deviation. To count each day once, station rows are deduplicated and multiple
    factors for the same day are averaged.
    """
    physical_stations = stations.where("station = physical_station")
    measured_factors = (
        measurements.where("wkr IS NOT NULL")
        .join(
            physical_stations.select("station", "observatory").distinct(), "observatory"
        )
        .groupBy("station", "gas_day")
        .agg(avg("wkr").alias("measured_wkr"))
    )
    published_factors = mean_factors(
        select_best(filter_window(feed, allocation.window)).where("wkr IS NOT NULL")
    )
    return (
        allocation.on_basis(
            zones=pin(physical_stations.select("station", "zone").distinct())
        )
        .loads("station")
        .where("weather_load IS NOT NULL")
        .join(published_factors, ZONE_DAY_KEY)
        .join(measured_factors, ["station", "gas_day"])
        .groupBy("station", "zone", month_label().alias("month"))
        .agg(
            count_distinct("gas_day").alias("days"),
            F.sum(volume_for_factor("wkr")).alias("smc_published"),
            F.sum(volume_for_factor("measured_wkr")).alias("smc_measured"),
        )
    )


def compute_repair_impact(delivered: Allocation, repaired: Allocation) -> DataFrame:
    """Compare point-days, anomalies and volume before and after registry repair, per company and month."""
    key_cols = ["company", "month"]
    measures = ("row_count", "anomaly_rows", "smc")
    monthly_dfs = (
        allocation.months().selectExpr(
            *key_cols, *(f"{name} AS {name}_{suffix}" for name in measures)
        )
        for suffix, allocation in (("before", delivered), ("after", repaired))
    )
    return union_and_sum_by_key(key_cols, *monthly_dfs)


def compare_snapshot_to_intervals(
    allocation: Allocation, snapshot: DataFrame
) -> DataFrame:
    """Compare row counts and volumes of common points with and without validity dates, per seller and month.

    ``allocation`` must contain the full registry, because a point counts as common even if its
    validity does not overlap the window.
    """
    join_key = ["point_id"]
    snapshot_ids = pin(snapshot.where(has_point_id()).select(*join_key).distinct())
    common_ids = pin(
        skew_join(
            allocation.points.select(*join_key), snapshot_ids, join_key, "left_semi"
        ).distinct()
    )

    def allocate_common_points(points: DataFrame, prefix: str) -> DataFrame:
        monthly_df = allocation.of(
            skew_join(points, common_ids, join_key, "left_semi")
        ).months()
        return monthly_df.selectExpr(
            "vat_id", "month", f"row_count AS {prefix}_rows", f"smc AS {prefix}_smc"
        )

    monthly_dfs = allocate_common_points(
        with_window_validity(snapshot, allocation.window), "snapshot"
    ), allocate_common_points(allocation.points, "interval")
    return union_and_sum_by_key(["vat_id", "month"], *monthly_dfs).select(
        "vat_id",
        "month",
        "snapshot_rows",
        "interval_rows",
        "snapshot_smc",
        "interval_smc",
    )


def decompose_volume_change(
    early: Allocation, revised: Allocation, current: Allocation
) -> DataFrame:
    """Decompose each company's monthly volume change into weather and registry components.

    ``revised`` is the early run with the new weather; ``current`` also has the new registry.
    """
    key_cols = ["company", "month"]
    runs = {"smc_early": early, "smc_revised": revised, "smc_current": current}
    volumes = (
        run.pooled("company").selectExpr(*key_cols, f"smc AS {volume_col}")
        for volume_col, run in runs.items()
    )
    return union_and_sum_by_key(key_cols, *volumes).select(
        *key_cols,
        "smc_early",
        "smc_current",
        settled(expr("smc_revised - smc_early")).alias("weather_part"),
        settled(expr("smc_current - smc_revised")).alias("registry_part"),
    )


def compute_daily_revisions(first_run: DataFrame, rerun: DataFrame) -> DataFrame:
    """Compute the change in each company's daily volume between the company aggregates of two runs."""
    key_cols = ["company", "gas_day"]
    volumes = union_and_sum_by_key(
        key_cols,
        first_run.selectExpr(*key_cols, "smc AS smc_first"),
        rerun.selectExpr(*key_cols, "smc AS smc_rerun"),
    )
    return volumes.withColumn("revision", settled(expr("smc_rerun - smc_first")))
