"""Entry points that run a streaming job on the available input and return its output table.

With an ``inbox``, a job incrementally processes the files added since its last call with the same ``output``.
Otherwise, it replays its entire source table from the data directory as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasalloc.periods import Period
from gasalloc.plans.defaults import WINDOW, destination
from gasalloc.runs.loading import load_allocation, load_basis
from gasalloc.sources.inputs import InputSource, Inputs
from gasalloc.streaming.corrections import (
    CorrectionBursts,
    HourlyCounts,
    RegistryState,
    UpdateAlerts,
)
from gasalloc.streaming.registry import CompanyVolumes
from gasalloc.streaming.weather import DailyFactors, ForecastDeviations, ZoneVolumes


def stream_best_factors(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Update the best weather factor per zone and day as publications and revisions arrive."""
    job = DailyFactors(spark, destination(spark, output, "best_factors"), window)
    return (
        job.catch_up(inbox) if inbox else job.replay(Inputs.of(spark, data).raw_feed())
    )


def stream_zone_volumes(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Update each zone's daily volume as weather revisions arrive."""
    inputs = Inputs.of(spark, data)
    job = ZoneVolumes(
        spark,
        destination(spark, output, "zone_volumes"),
        load_allocation(inputs, window, mode=None),
    )
    return job.catch_up(inbox) if inbox else job.replay(inputs.raw_feed())


def stream_forecast_deviations(
    spark: SparkSession,
    data: InputSource,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Detect zone-days that need reallocation because the final weather deviates from the forecast."""
    job = ForecastDeviations(spark, destination(spark, output, "forecast_deviations"))
    return (
        job.catch_up(inbox) if inbox else job.replay(Inputs.of(spark, data).raw_feed())
    )


def stream_company_volumes(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Update the daily company aggregate as registry rows arrive."""
    inputs = Inputs.of(spark, data)
    output_dir = destination(spark, output, "company_volumes")
    job = CompanyVolumes(
        spark, output_dir, load_basis(inputs, window), inputs.companies()
    )
    return job.catch_up(inbox) if inbox else job.replay(inputs.raw_points())


def stream_registry_state(
    spark: SparkSession,
    data: InputSource,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain the latest state of each corrected registry row as messages arrive."""
    job = RegistryState(spark, destination(spark, output, "registry_state"))
    return (
        job.catch_up(inbox)
        if inbox
        else job.replay(Inputs.of(spark, data).raw_updates())
    )


def stream_update_counts(
    spark: SparkSession,
    data: InputSource,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count correction messages per hour to monitor the feed."""
    job = HourlyCounts(spark, destination(spark, output, "update_counts"))
    return (
        job.catch_up(inbox)
        if inbox
        else job.replay(Inputs.of(spark, data).raw_updates())
    )


def stream_update_alerts(
    spark: SparkSession,
    data: InputSource,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Emit an alert for each correction that would leave its point unallocated or anomalous."""
    inputs = Inputs.of(spark, data)
    job = UpdateAlerts(
        spark,
        destination(spark, output, "update_alerts"),
        inputs.stations(),
        inputs.profiles(),
    )
    return job.catch_up(inbox) if inbox else job.replay(inputs.raw_updates())


def stream_correction_bursts(
    spark: SparkSession,
    data: InputSource,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each point's corrections into bursts so the point is reallocated only once per burst."""
    job = CorrectionBursts(spark, destination(spark, output, "correction_bursts"))
    return (
        job.catch_up(inbox)
        if inbox
        else job.replay(Inputs.of(spark, data).raw_updates())
    )
