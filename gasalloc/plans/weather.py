"""Jobs that process the weather feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gasalloc.modes import BEST, FINAL, FORECAST, parse_mode_series
from gasalloc.operators import weather
from gasalloc.periods import Period
from gasalloc.plans.defaults import (
    FINAL_WINDOW,
    PROVISIONAL_RUN_STAMP,
    WINDOW,
    destination,
)
from gasalloc.reports import weather as reports
from gasalloc.sources.inputs import InputSource, Inputs
from gasalloc.stores.factors import FactorStore


def _load_feed(
    spark: SparkSession, data: InputSource, window: Period | None = None
) -> DataFrame:
    return Inputs.of(spark, data).feed(window)


def _daily_factors(
    spark: SparkSession, data: InputSource, window: Period, mode: str
) -> DataFrame:
    feed = _load_feed(spark, data, window)
    weather.require_series(feed, window, mode)
    return weather.daily_weather_factors(feed, window, mode)


def daily_factors_best(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Return a factor for every zone and day, using the highest-priority series published for that day."""
    return _daily_factors(spark, data, window, BEST)


def daily_factors_final(
    spark: SparkSession, data: InputSource, window: Period = FINAL_WINDOW
) -> DataFrame:
    """Return a factor for every zone and day, using only the final series."""
    return _daily_factors(spark, data, window, FINAL)


def daily_factors_forecast(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Return a factor for every zone and day, using only the same-day morning forecast."""
    return _daily_factors(spark, data, window, FORECAST)


def daily_factors_named_series(
    spark: SparkSession, data: InputSource, window: Period = WINDOW, mode: str = "p1_11"
) -> DataFrame:
    """Return a factor for every zone and day, using only the series specified by ``mode``."""
    return _daily_factors(spark, data, window, mode)


def zone_day_grid(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Return the zone-days that get a factor regardless of mode. Points in other zones are anomalies."""
    return weather.zone_day_grid(_load_feed(spark, data, window), window)


def select_best(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Return the feed records used in best mode, to trace a volume back to its series and revision."""
    return weather.select_best(_load_feed(spark, data, window))


def select_final(
    spark: SparkSession, data: InputSource, window: Period = FINAL_WINDOW
) -> DataFrame:
    """Return the feed records used in final mode."""
    return weather.select_final(_load_feed(spark, data, window))


def select_forecast(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Return the feed records used in forecast mode."""
    return weather.select_forecast(_load_feed(spark, data, window))


def select_series(
    spark: SparkSession, data: InputSource, window: Period = WINDOW, mode: str = "p1_11"
) -> DataFrame:
    """Return the feed records used by a run on the series specified by ``mode``."""
    return weather.select_series(
        _load_feed(spark, data, window), parse_mode_series(mode)
    )


def latest_revisions(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the latest revision per series, zone and day, along with that day's top priority."""
    return weather.latest_revision(_load_feed(spark, data))


def series_horizon(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the date coverage per series and zone, which shows the last day a run has data for."""
    return reports.compute_series_horizon(_load_feed(spark, data))


def tied_factor_audit(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find feed records tied on the latest timestamp. Each extra record duplicates its zone-day's allocation."""
    return reports.find_tied_factors(_load_feed(spark, data))


def find_weather_gaps(
    spark: SparkSession, data: InputSource, window: Period = FINAL_WINDOW
) -> DataFrame:
    """Find the date ranges in which a final run falls back to the neutral factor."""
    return reports.find_final_series_gaps(_load_feed(spark, data, window), window)


def compute_forecast_accuracy(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the bias and error of each provisional series against the final series, by zone."""
    return reports.forecast_accuracy(_load_feed(spark, data))


def weather_revision_stats(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the number and magnitude of revisions for each published factor."""
    return reports.compute_revision_stats(_load_feed(spark, data))


def upsert_factor_table(
    spark: SparkSession,
    data: InputSource,
    late_stamps: tuple[str, str] = (f"{WINDOW.start:%Y%m%d}", PROVISIONAL_RUN_STAMP),
    output: str | None = None,
) -> DataFrame:
    """Upsert the feed into the stored table of current factors in three batches.

    Records timestamped within ``late_stamps`` are merged last, after newer ones, to simulate a backfill.
    """
    raw_feed = Inputs.of(spark, data).raw_feed()
    timestamp = col("data_wkr")
    is_older = timestamp.isNull() | (timestamp < late_stamps[0])
    is_newer = timestamp >= late_stamps[1]
    store = FactorStore(spark, destination(spark, output, "factor_store"))
    for batch_filter in (is_older, is_newer, ~is_older & ~is_newer):
        store.merge(raw_feed.where(batch_filter))
    return store.read()
