"""Meter reading jobs. As in settlement, allocations use final weather and both registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasalloc.execution import run_concurrently, materialize_to_parquet
from gasalloc.filesystem import join_path
from gasalloc.functions.days import month_label
from gasalloc.modes import FINAL
from gasalloc.operators import readings
from gasalloc.operators.allocation import Allocation
from gasalloc.periods import Period
from gasalloc.plans.defaults import GAS_YEAR, WINDOW, destination
from gasalloc.reports import meters as reports
from gasalloc.runs.loading import load_run_allocation
from gasalloc.sources.inputs import InputSource, Inputs
from gasalloc.sources.sinks import publish_table


def _load_allocation_and_intervals(
    inputs: Inputs, window: Period
) -> tuple[Allocation, DataFrame]:
    return run_concurrently(
        inputs.spark,
        lambda: load_run_allocation(inputs, window, FINAL, with_company=False),
        lambda: materialize_to_parquet(
            readings.reading_intervals(inputs.readings()), "intervals"
        ),
    )


def meter_reading_intervals(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Compute the volume between consecutive readings of each point and quarantine invalid readings."""
    meter_readings = Inputs.of(spark, data).readings()
    publish_table(
        readings.unusable_readings(meter_readings),
        destination(spark, output, "rejected_readings"),
    )
    return readings.reading_intervals(meter_readings)


def meter_reading_adjustments(
    spark: SparkSession,
    data: InputSource,
    window: Period = GAS_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Publish the daily adjustments that reconcile allocated and metered volumes, partitioned by month."""
    allocation, intervals = _load_allocation_and_intervals(
        Inputs.of(spark, data), window
    )
    output_dir = destination(spark, output, "meter_adjustments")
    publish_table(
        readings.intervals_left_out(intervals, window),
        join_path(output_dir, "intervals_left_out"),
    )
    adjustments = readings.daily_adjustments(allocation, intervals).withColumn(
        "month", month_label()
    )
    return publish_table(adjustments, join_path(output_dir, "daily"), ["month"]).drop(
        "month"
    )


def annual_volume_from_readings(
    spark: SparkSession,
    data: InputSource,
    window: Period = GAS_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Publish each point's weather-normalized annual volume from its readings, for updating the registry."""
    volumes = readings.metered_annual_volumes(
        *_load_allocation_and_intervals(Inputs.of(spark, data), window)
    )
    return publish_table(volumes, destination(spark, output, "metered_annual_volumes"))


def profile_fit_from_readings(
    spark: SparkSession, data: InputSource, window: Period = GAS_YEAR
) -> DataFrame:
    """Find the best-fitting load profile for each frequently read point, to detect misassigned profiles."""
    return reports.evaluate_profile_fits(
        *_load_allocation_and_intervals(Inputs.of(spark, data), window)
    )


def overdue_meter_readings(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Return active points with an overdue reading at the end of the window, for follow-up with distributors."""
    inputs = Inputs.of(spark, data)
    return reports.find_overdue_readings(inputs.points(), inputs.readings(), window.end)
