"""Reconcile allocated volumes with meter readings."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    datediff,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from gasalloc.execution import (
    CheckpointedTable,
    prepare_lookup,
    pin,
    repartition_by_keys,
)
from gasalloc.functions.days import day_count
from gasalloc.functions.volumes import daily_share, is_finite
from gasalloc.operators.allocation import Allocation, attach_weather, pool, with_volumes
from gasalloc.operators.basis import NO_WEATHER, AllocationBasis
from gasalloc.operators.intervals import clip_to_window, expand_to_window_days
from gasalloc.operators.registry import attach_zone
from gasalloc.operators.skew import expand_by_key, skew_join
from gasalloc.periods import Period

_INTERVAL = ("interval_from", "interval_to", "measured_smc")


def unusable_readings(readings: DataFrame) -> DataFrame:
    """Return the rejected readings with their raw values and rejection ``reason``."""
    return readings.where("rejection IS NOT NULL").selectExpr(
        "delivered.*", "rejection AS reason"
    )


def reading_intervals(readings: DataFrame) -> DataFrame:
    """Build the intervals between each point's consecutive readings, with their ``status`` and ``measured_smc``.

    Readings are deduplicated to the last one sent for each point and day. This uses map-side aggregation, so a
    point's window partition has at most one row per day. ``measured_smc`` is null if the meter changed or the
    cumulative total decreased.
    """
    valid_readings = readings.where("rejection IS NULL")
    daily_readings = valid_readings.groupBy("point_id", "gas_day").agg(
        expr("max(struct(reading_id, total_smc, meter)) AS later")
    )
    window_spec = Window.partitionBy("point_id").orderBy("gas_day")
    lag_columns = {
        "earlier": lag("later").over(window_spec),
        "interval_from": lag("gas_day").over(window_spec) + 1,
    }
    status = """CASE WHEN earlier.meter != later.meter THEN 'meter_change'
                     WHEN later.total_smc < earlier.total_smc THEN 'backwards' ELSE 'ok' END"""
    return (
        daily_readings.withColumns(lag_columns)
        .where("earlier IS NOT NULL")
        .select(
            "point_id",
            "interval_from",
            col("gas_day").alias("interval_to"),
            day_count("interval_from", "gas_day").alias("days"),
            expr(f"{status} AS status"),
            expr(
                f"IF({status} = 'ok', later.total_smc - earlier.total_smc, NULL) AS measured_smc"
            ),
        )
    )


def _exclusion_reason(window: Period) -> Column:
    in_window = window.contains("interval_from") & window.contains("interval_to")
    return when(col("status") != "ok", col("status")).when(~in_window, "outside_window")


def comparable_intervals(intervals: DataFrame, window: Period) -> DataFrame:
    """Return the intervals that have a measured volume and fall entirely within the window."""
    return intervals.where(_exclusion_reason(window).isNull())


def intervals_left_out(intervals: DataFrame, window: Period) -> DataFrame:
    """Return the intervals excluded from reconciliation for the window, each with its ``reason``."""
    return intervals.withColumn("reason", _exclusion_reason(window)).where(
        "reason IS NOT NULL"
    )


def _with_coefficients_and_weather(
    days: DataFrame, basis: AllocationBasis
) -> DataFrame:
    """Join profile coefficients and weather factors. Days missing from the profile get a null ``year_month``."""
    with_coefficients = days.join(
        basis.profiles.for_join(), ["profile", "gas_day"], "left"
    )
    return attach_weather(with_coefficients, basis.factors.for_join())


def _build_share_calendars(basis: AllocationBasis) -> CheckpointedTable:
    """Build date-ordered arrays of a single registry row's daily rates over the window, per profile and zone.

    ``priced_rows`` counts the allocation rows with a share and is null on days with no rows. ``shares`` sums their
    shares. Infinite volumes use ``infinite_shares`` instead, where tied shares with opposite signs produce NaN.
    """
    keys = ["profile", "zone"]
    no_weather_zone = basis.zones.rows.sparkSession.sql(
        f"SELECT '{NO_WEATHER}' AS zone"
    )
    zones = prepare_lookup(
        basis.zones.rows.select("zone").dropna().unionByName(no_weather_zone).distinct()
    )
    profile_zones = (
        basis.profiles.rows.select("profile").dropna().distinct().crossJoin(zones)
    )
    days = expand_to_window_days(
        repartition_by_keys(profile_zones, keys, basis.window.days), basis.window
    )
    aggregations = {
        "priced_rows": "sum(CASE WHEN k IS NOT NULL THEN factor_rows WHEN year_month IS NOT NULL THEN 0 END)",
        "shares": "sum(k * factor_rows)",
        "infinite_shares": "sum(k * double('Infinity'))",
    }
    return pin(
        _with_coefficients_and_weather(days, basis)
        .withColumn("k", daily_share(col("wkr")))
        .groupBy(*keys, "gas_day")
        .agg(*(expr(agg_sql).alias(name) for name, agg_sql in aggregations.items()))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("gas_day", *aggregations))).alias("calendar")
        )
        .select(*keys, *(f"calendar.{name}" for name in aggregations))
    )


def _daily_array_sql(measure: str) -> str:
    """Build SQL that computes a measure from an interval's ``pools`` for each of its ``days``.

    See :func:`_aggregate_metered_days` for the available measures.
    """
    priced_rows, share, volume_share = (
        f"get(pool.{name}, datediff(day, pool.valid_from))"
        for name in ("priced_rows", "shares", "volume_shares")
    )

    def sum_over_pools(value_sql: str) -> str:
        return f"aggregate(pools, 0D, (so_far, pool) -> so_far + coalesce({value_sql}, 0D))"

    def max_over_pools(field: str, sql_type: str) -> str:
        merge_sql = f"IF({priced_rows} IS NULL, so_far, greatest(so_far, pool.{field}))"
        return f"aggregate(pools, {sql_type}(NULL), (so_far, pool) -> {merge_sql})"

    sql_by_measure = {
        "allocated_smc": sum_over_pools(f"{volume_share} * pool.annual_volume / 100"),
        "share": f"try_divide({sum_over_pools(f'{share} * pool.point_rows')}, {sum_over_pools(f'{priced_rows} * pool.point_rows')})",
        "vat_id": max_over_pools("vat_id", "string"),
        "registry_volume": max_over_pools("registry_volume", "double"),
    }
    return f"transform(days, day -> {sql_by_measure[measure]}) AS {measure}"


def _days_from_calendars(
    df: DataFrame, basis: AllocationBasis, measures: Sequence[str]
) -> DataFrame:
    """Compute the daily rows for :func:`_aggregate_metered_days`, using per-interval arrays to avoid sorting them."""
    slice_args = datediff("valid_from", lit(basis.window.start)) + 1, day_count(
        "valid_from", "valid_to"
    )
    volume_shares = when(is_finite("annual_volume"), col("shares")).otherwise(
        col("infinite_shares")
    )
    calendars = {"priced_rows": col("priced_rows"), "volume_shares": volume_shares}
    if "share" in measures:
        calendars["shares"] = col("shares")
    fields = (
        "valid_from",
        "valid_to",
        "point_rows",
        "annual_volume",
        "vat_id",
        "registry_volume",
    )
    pool_struct = struct(
        *fields,
        *(
            F.slice(values, *slice_args).alias(name)
            for name, values in calendars.items()
        ),
    )
    daily_measures = ["allocated_smc", *measures]
    return (
        skew_join(df, _build_share_calendars(basis), ["profile", "zone"], "left")
        .withColumn("pool", when(isnotnull("shares"), pool_struct))
        .withColumn("measured", when(isnotnull("interval_from"), struct(*_INTERVAL)))
        .groupBy("point_id")
        .agg(
            collect_list("pool").alias("pools"),
            collect_list("measured").alias("intervals"),
        )
        .selectExpr("point_id", "pools", "inline(intervals)")
        .withColumn(
            "pools",
            expr(
                "filter(pools, p -> p.valid_from <= interval_to AND interval_from <= p.valid_to)"
            ),
        )
        .withColumn("days", sequence("interval_from", "interval_to"))
        .selectExpr(
            "point_id",
            *_INTERVAL,
            "days AS gas_day",
            *map(_daily_array_sql, daily_measures),
        )
        .withColumn(
            "interval_smc",
            expr("aggregate(allocated_smc, 0D, (so_far, smc) -> so_far + smc)"),
        )
        .withColumn(
            "interval_size",
            expr("aggregate(allocated_smc, 0D, (so_far, smc) -> so_far + abs(smc))"),
        )
        .select(
            "point_id",
            *_INTERVAL,
            "interval_smc",
            "interval_size",
            inline(arrays_zip("gas_day", *daily_measures)),
        )
    )


def _aggregate_metered_days(
    allocation: Allocation,
    intervals: DataFrame,
    measures: Sequence[str],
    finalize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build one row per point and day of each comparable interval, then apply ``finalize``.

    ``finalize`` may aggregate within a point. Each row has its interval, the point's total ``allocated_smc`` for
    that day and the requested ``measures`` over the same allocation rows: mean ``share``, maximum ``vat_id`` or
    maximum ``registry_volume``. ``interval_smc`` sums ``allocated_smc`` over the interval, and ``interval_size``
    sums its absolute values.

    Intervals and registry rows are partitioned by point and then expanded together in the same task, so daily rows
    are never shuffled or joined to each other. Points with too many rows for this fall back to per-day aggregation.
    """
    basis = allocation.basis
    valid_intervals = comparable_intervals(intervals, allocation.window).selectExpr(
        "point_id", *_INTERVAL, "interval_from AS valid_from", "interval_to AS valid_to"
    )
    metered_ranges = valid_intervals.groupBy("point_id").agg(
        expr("min(valid_from) AS first_day"), expr("max(valid_to) AS last_day")
    )
    bounds = {
        "valid_from": greatest("valid_from", "first_day"),
        "valid_to": least("valid_to", "last_day"),
    }
    metered_points = skew_join(
        clip_to_window(allocation.points, allocation.window),
        pin(metered_ranges),
        ["point_id"],
    ).withColumns(bounds)
    max_aggregations = expr("max(vat_id) AS vat_id"), expr(
        "max(annual_volume) AS registry_volume"
    )
    pools = pool(
        metered_points.where("valid_from <= valid_to"),
        ["point_id", "station", "profile"],
        *max_aggregations,
    )

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        days = df.withColumn("gas_day", expr("explode(sequence(valid_from, valid_to))"))
        daily_volumes = with_volumes(_with_coefficients_and_weather(days, basis))
        weight = "IF(k IS NULL, NULL, point_rows * factor_rows)"
        daily_totals = daily_volumes.groupBy("point_id", "gas_day").agg(
            *(F.max(name).alias(name) for name in _INTERVAL),
            *(
                expr(f"max(IF(year_month IS NULL, NULL, {name})) AS {name}")
                for name in ("vat_id", "registry_volume")
            ),
            expr("coalesce(sum(smc * factor_rows), 0) AS allocated_smc"),
            expr(f"sum(k * {weight}) / sum({weight}) AS share"),
        )
        over_clause = "OVER (PARTITION BY point_id, interval_from)"
        return daily_totals.where("interval_from IS NOT NULL").selectExpr(
            "*",
            f"sum(allocated_smc) {over_clause} AS interval_smc",
            f"sum(abs(allocated_smc)) {over_clause} AS interval_size",
        )

    return expand_by_key(
        attach_zone(pools, basis.zones)
        .fillna({"zone": NO_WEATHER})
        .unionByName(valid_intervals, allowMissingColumns=True),
        "point_id",
        allocation.window.days,
        lambda df: finalize(aggregate_by_day(df)),
        gather=lambda df: finalize(_days_from_calendars(df, basis, measures)),
        row_yield=day_count("valid_from", "valid_to"),
    )


def daily_adjustments(allocation: Allocation, intervals: DataFrame) -> DataFrame:
    """Distribute the difference between each interval's measured and allocated volume across its days.

    ``adjustment_smc`` is prorated by absolute daily allocated volume, or split evenly if nothing was allocated.
    """
    day_weight = "coalesce(try_divide(abs(allocated_smc), interval_size), 1 / (datediff(interval_to, interval_from) + 1))"
    adjustment = f"(measured_smc - interval_smc) * {day_weight} AS adjustment_smc"
    columns = (
        "point_id",
        "gas_day",
        "interval_from",
        "interval_to",
        "vat_id",
        "allocated_smc",
        adjustment,
    )
    return _aggregate_metered_days(
        allocation, intervals, ["vat_id"], lambda days: days.selectExpr(*columns)
    )


def metered_annual_volumes(allocation: Allocation, intervals: DataFrame) -> DataFrame:
    """Compute the annual volume at which each point's allocation would match its meter readings.

    The registry volume is included for comparison. Only intervals where the point has a share on every day are used.
    """

    def aggregate_by_point(days: DataFrame) -> DataFrame:
        latest_registry_volume = expr(
            "max_by(registry_volume, last_day) AS registry_volume"
        )
        interval_totals = (
            days.withColumnRenamed("gas_day", "last_day")
            .groupBy("point_id", *_INTERVAL)
            .agg(
                expr("count(*) AS days"),
                expr("every(share IS NOT NULL) AS complete"),
                expr("sum(share) AS year_percent"),
                expr("max(last_day) AS last_day"),
                latest_registry_volume,
            )
        )
        return (
            interval_totals.where("complete")
            .groupBy("point_id")
            .agg(
                expr("int(sum(days)) AS days"),
                expr("sum(measured_smc) AS measured_smc"),
                expr("sum(year_percent) AS year_percent"),
                expr("max(last_day) AS last_day"),
                latest_registry_volume,
            )
        )

    return _aggregate_metered_days(
        allocation, intervals, ["share", "registry_volume"], aggregate_by_point
    ).selectExpr(
        "point_id",
        "days",
        "last_day",
        "measured_smc",
        "year_percent",
        "IF(year_percent > 0, 100 * measured_smc / year_percent, NULL) AS metered_volume",
        "registry_volume",
    )
