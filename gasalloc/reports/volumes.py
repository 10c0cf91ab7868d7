"""Allocated volumes by point, seller, station and zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bit_count,
    bit_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    first,
    lag,
    lit,
    rank,
    row_number,
    sort_array,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from gasalloc.functions.codes import (
    ALL,
    OTHER_GROUP,
    distributor,
    has_point_id,
    usage_type,
)
from gasalloc.functions.days import first_day_in, last_day_in, month_label
from gasalloc.functions.volumes import NEUTRAL_FACTOR, settled, total
from gasalloc.operators.allocation import Allocation, volume_for_factor
from gasalloc.operators.basis import mean_factors
from gasalloc.operators.intervals import fill_missing_days
from gasalloc.operators.weather import ZONE_DAY_KEY

# First and last calendar month of each quarter of the gas year, which starts in October.
GAS_YEAR_QUARTERS = {
    "oct_dec": (10, 12),
    "jan_mar": (1, 3),
    "apr_jun": (4, 6),
    "jul_sep": (7, 9),
}


def point_monthly_volumes(allocation: Allocation) -> DataFrame:
    """Aggregate volume and days supplied per point, seller and month, counting distinct days with bitmasks."""
    return (
        allocation.months()
        .groupBy("point_id", "vat_id", "month")
        .agg(
            bit_or("days").alias("days"),
            bit_or("anomalous_days").alias("anomalous_days"),
            total("smc"),
        )
        .select(
            "point_id",
            "vat_id",
            "month",
            first_day_in("days").alias("first_day"),
            last_day_in("days").alias("last_day"),
            bit_count("days").alias("days"),
            bit_count("anomalous_days").alias("anomalous_days"),
            "smc",
        )
    )


def get_top_points(allocation: Allocation, top_n: int) -> DataFrame:
    """Return the ``top_n`` points by volume in each zone and month, with their share of the zone total."""
    group_cols = ["zone", "month"]
    allocated_df = allocation.where(has_point_id()).months().where("priced_rows > 0")
    volumes = allocated_df.groupBy(*group_cols, "point_id").agg(total("smc"))
    # Spark pushes the rank limit down, so each task shuffles only its top rows for this window.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        settled(col("smc")).desc(), "point_id"
    )
    top_points = volumes.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= top_n
    )
    zone_totals = volumes.groupBy(*group_cols).agg(F.sum("smc").alias("zone_smc"))
    return top_points.join(zone_totals, group_cols).selectExpr(
        *group_cols, "place", "point_id", "smc", "try_divide(smc, zone_smc) AS share"
    )


def build_seller_statement(allocation: Allocation) -> DataFrame:
    """Compute point count, volume, market share and rank per seller and month.

    The window functions run after aggregation, on one row per seller and month.
    """
    month_window = Window.partitionBy("month")
    seller_window = Window.partitionBy("vat_id").orderBy("month")
    month_start = to_date("month", "yyyyMM")
    is_consecutive_month = (
        add_months(lag(month_start).over(seller_window), 1) == month_start
    )
    return (
        allocation.months()
        .groupBy("vat_id", "month", "company")
        .agg(count_distinct("point_id").alias("points"), total("smc"))
        .withColumn("share", try_divide("smc", F.sum("smc").over(month_window)))
        .withColumn(
            "seller_rank", rank().over(month_window.orderBy(settled(col("smc")).desc()))
        )
        .withColumn(
            "previous_rank",
            when(is_consecutive_month, lag("seller_rank").over(seller_window)),
        )
    )


def aggregate_distributor_volumes(allocation: Allocation) -> DataFrame:
    """Aggregate point count, volume and point-days without a volume per distributor, seller and month."""
    return (
        allocation.of(allocation.points.withColumn("distributor", distributor()))
        .months()
        .groupBy("distributor", "vat_id", "month")
        .agg(
            count_distinct("point_id").alias("points"),
            total("smc"),
            total("anomaly_rows"),
        )
    )


def compute_seller_running_volume(allocation: Allocation) -> DataFrame:
    """Compute each seller's volume for every day, with its month-to-date total and seven-day moving average."""
    daily_volumes = (
        allocation.pooled("vat_id").groupBy("vat_id", "gas_day").agg(total("smc"))
    )
    month_to_date_window = Window.partitionBy(
        "vat_id", trunc("gas_day", "month")
    ).orderBy("gas_day")
    rolling_window = Window.partitionBy("vat_id").orderBy("gas_day").rowsBetween(-6, 0)
    gap_filled_df = fill_missing_days(
        daily_volumes, ["vat_id"], allocation.window
    ).withColumn("smc", expr("coalesce(smc, 0)"))
    return gap_filled_df.withColumns(
        {
            "month_to_date": F.sum("smc").over(month_to_date_window),
            "mean_7_days": when(
                count("*").over(rolling_window) == 7, avg("smc").over(rolling_window)
            ),
        }
    )


def aggregate_quarterly_volumes(allocation: Allocation) -> DataFrame:
    """Aggregate volume per seller and usage type for each gas-year quarter and for the full year."""
    quarter_aggs = (
        expr(
            f"coalesce(sum(IF(calendar_month BETWEEN {first_month} AND {last_month}, smc, NULL)), 0) AS smc_{quarter}"
        )
        for quarter, (first_month, last_month) in GAS_YEAR_QUARTERS.items()
    )
    return (
        allocation.months()
        .groupBy("vat_id", "profile", "month")
        .agg(total("smc"), total("row_count"))
        .withColumn("calendar_month", expr("CAST(right(month, 2) AS INT)"))
        .groupBy("vat_id", usage_type().alias("usage_type"))
        .agg(*quarter_aggs, F.sum("smc").alias("smc_year"), total("row_count"))
    )


def compute_subtotals(allocation: Allocation) -> DataFrame:
    """Compute a cube of volumes and exact distinct point counts over month, company, treatment group and usage type.

    The built-in cube would shuffle every point sixteen times. Instead, points are grouped and counted
    by the set of cube cells they occur in, and only those few sets are expanded to all grouping sets.
    """
    dimensions = ["month", "company", "treatment_group", "usage_type"]
    measures = ("smc", "smc_no_wkr", "row_count")

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        for dimension in dimensions:
            df = df.withColumn(dimension, explode(array(dimension, lit(ALL))))
        return df

    allocated_df = (
        allocation.months()
        .where("priced_rows > 0")
        .withColumns({"usage_type": usage_type(), "row_count": col("priced_rows")})
        .fillna({"treatment_group": OTHER_GROUP})
    )
    measure_totals = expand_grouping_sets(
        allocated_df.groupBy(*dimensions).agg(*map(total, measures))
    )
    cell_sets = (
        allocated_df.groupBy("point_id")
        .agg(sort_array(collect_set(struct(*dimensions))).alias("cells"))
        .groupBy("cells")
        .agg(expr("count(*) AS points"))
    )
    point_counts = (
        expand_grouping_sets(cell_sets.selectExpr("cells", "points", "inline(cells)"))
        .distinct()
        .drop("cells")
    )
    combined_df = measure_totals.unionByName(point_counts, allowMissingColumns=True)
    return combined_df.groupBy(*dimensions).agg(*map(total, measures), total("points"))


def find_station_peaks(allocation: Allocation) -> DataFrame:
    """Find each station's peak day, with each company's volume on that day and its own daily peak and mean."""
    allocated_df = allocation.pooled("station", "company").where("smc IS NOT NULL")
    daily_volumes = allocated_df.groupBy("station", "company", "gas_day").agg(
        total("smc")
    )
    peak_window = Window.partitionBy("station").orderBy(
        settled(col("station_smc")).desc(), "gas_day"
    )
    return (
        daily_volumes.repartition("station")
        .withColumn(
            "station_smc", F.sum("smc").over(Window.partitionBy("station", "gas_day"))
        )
        .withColumn("peak_day", first("gas_day").over(peak_window))
        .withColumn("station_peak_smc", first("station_smc").over(peak_window))
        .groupBy("station", "company", "peak_day", "station_peak_smc")
        .agg(
            expr("sum(IF(gas_day = peak_day, smc, 0)) AS smc_on_peak_day"),
            expr("max(smc) AS own_peak_smc"),
            expr("avg(smc) AS mean_daily_smc"),
        )
    )


def weather_effect(allocation: Allocation) -> DataFrame:
    """Compute weather-driven volume and sensitivity per unit of weather factor, by zone, usage type and month."""
    return (
        allocation.loads("profile")
        .where("weather_load IS NOT NULL")
        .join(allocation.basis.factors.for_join(mean_factors), ZONE_DAY_KEY)
        .groupBy("zone", usage_type().alias("usage_type"), month_label().alias("month"))
        .agg(
            F.sum(volume_for_factor("wkr", "factor_rows")).alias("smc"),
            F.sum(volume_for_factor(NEUTRAL_FACTOR, "factor_rows")).alias("smc_no_wkr"),
            expr("sum(weather_load * load_scale * factor_rows) AS sensitivity"),
        )
        .withColumn("weather_effect", settled(expr("smc - smc_no_wkr")))
        .select(
            "zone",
            "usage_type",
            "month",
            "smc",
            "smc_no_wkr",
            "weather_effect",
            "sensitivity",
        )
    )
