"""Jobs that report allocated volumes, using the best available weather unless otherwise noted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasalloc.execution import run_concurrently
from gasalloc.modes import BEST, FINAL, FORECAST
from gasalloc.periods import Period
from gasalloc.plans.defaults import GAS_YEAR, WINDOW, destination
from gasalloc.reports import scenarios, volumes
from gasalloc.runs.loading import (
    build_allocation,
    load_allocation,
    load_company_allocation,
    load_factors,
    load_run_allocation,
)
from gasalloc.sources.inputs import InputSource, Inputs
from gasalloc.sources.sinks import publish_table


def point_monthly_volumes(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Write the billing table of volumes and day counts per point, seller and month, partitioned by month."""
    monthly_volumes = volumes.point_monthly_volumes(
        load_allocation(Inputs.of(spark, data), window)
    )
    return publish_table(
        monthly_volumes, destination(spark, output, "point_monthly_volumes"), ["month"]
    )


def top_points_per_zone(
    spark: SparkSession, data: InputSource, window: Period = WINDOW, places: int = 10
) -> DataFrame:
    """Return the top points by volume for each zone and month."""
    return volumes.get_top_points(
        load_allocation(Inputs.of(spark, data), window), places
    )


def seller_monthly_statement(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Compute each seller's monthly point count, volume, market share and rank."""
    return volumes.build_seller_statement(
        load_company_allocation(Inputs.of(spark, data), window)
    )


def distributor_monthly_volumes(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Aggregate monthly volume by seller and distribution network to reconcile distributor invoices."""
    return volumes.aggregate_distributor_volumes(
        load_allocation(Inputs.of(spark, data), window)
    )


def seller_running_volume(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Compute each seller's daily volume, month-to-date total and seven-day moving average."""
    return volumes.compute_seller_running_volume(
        load_allocation(Inputs.of(spark, data), window)
    )


def volume_subtotals(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Compute dashboard subtotals for every combination of month, company, treatment group and usage type."""
    return volumes.compute_subtotals(
        load_company_allocation(Inputs.of(spark, data), window)
    )


def station_peak_days(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Find each station's peak day, with a breakdown by company, for booking transport capacity."""
    return volumes.find_station_peaks(
        load_company_allocation(Inputs.of(spark, data), window)
    )


def weather_effect_by_zone(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Compute the volume change due to weather by zone, usage type and month."""
    return volumes.weather_effect(load_allocation(Inputs.of(spark, data), window))


def gas_year_volumes(
    spark: SparkSession, data: InputSource, window: Period = GAS_YEAR
) -> DataFrame:
    """Aggregate each seller's quarterly volumes over a gas year, using final weather and both registries."""
    return volumes.aggregate_quarterly_volumes(
        load_run_allocation(Inputs.of(spark, data), window, FINAL, with_company=False)
    )


def forecast_final_imbalance(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Compute each seller's short or long imbalance caused by differences between forecast and final weather."""
    inputs = Inputs.of(spark, data)
    allocation, forecast_factors, final_factors = run_concurrently(
        spark,
        lambda: load_allocation(inputs, window, mode=None),
        lambda: load_factors(inputs, window, FORECAST),
        lambda: load_factors(inputs, window, FINAL),
    )
    return scenarios.compute_forecast_imbalance(
        allocation, forecast_factors, final_factors
    )


def volumes_by_series(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Compute each company's daily volume under all 16 weather series to show its sensitivity to the mode."""
    inputs = Inputs.of(spark, data)
    return scenarios.compute_volumes_by_series(
        load_company_allocation(inputs, window, mode=None), inputs.feed(window)
    )


def measured_vs_published_volumes(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Compare station volumes under zone and observatory weather to detect stations mapped to the wrong zone."""
    inputs = Inputs.of(spark, data)
    allocation = load_allocation(inputs, window, mode=None)
    stations = inputs.stations(with_observatory=True)
    return scenarios.compare_measured_to_published(
        allocation, stations, inputs.feed(window), inputs.observatory_weather()
    )


def snapshot_vs_interval_volumes(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Measure how ignoring validity dates changes each seller's volume, for points present in both registries."""
    inputs = Inputs.of(spark, data)
    return scenarios.compare_snapshot_to_intervals(
        build_allocation(inputs, window, BEST, inputs.points), inputs.snapshot()
    )
