"""Resolve the revised weather feed into the factors that a run uses.

The feed grows with every revision, while the number of zones and days stays small. It is read once: each task
keeps only its top-ranked rows, and identical rows are collapsed into one with a count, ``factor_rows``.
A zone-day with many revisions or duplicates therefore never has to fit into one task.

Rows that tie on the latest timestamp are all kept: a run allocates the day once for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from gasalloc.execution import checkpoint, replicate_rows
from gasalloc.functions.volumes import NEUTRAL_FACTOR, total
from gasalloc.modes import FINAL_SERIES, FORECAST_SERIES, Series, parse_mode_series
from gasalloc.operators.intervals import (
    fill_missing_days,
    filter_window,
    expand_to_window_days,
)
from gasalloc.periods import Period

ZONE_DAY_KEY = ["zone", "gas_day"]
SERIES_DAY_KEY = [*ZONE_DAY_KEY, "kind", "slot"]


class MissingSeriesError(ValueError):
    """The series that a mode reads was not published in the window."""


def is_series(series: Series) -> Column:
    return col("priority") == series.priority


def filter_valid_publications(feed: DataFrame) -> DataFrame:
    """Keep the publications that belong to a known series and have a timestamp."""
    return feed.where("priority IS NOT NULL AND issued_at IS NOT NULL")


def filter_issued_before(feed: DataFrame, cutoff: str) -> DataFrame:
    """Keep the rows issued before ``cutoff``, a timestamp or just a yyyyMMdd date."""
    return feed.where(col("issued_at") < cutoff)


def require_series(feed: DataFrame, window: Period, mode: str) -> None:
    """Raise ``MissingSeriesError`` if the mode names a series with no timestamped row in the window."""
    series = parse_mode_series(mode)
    if (
        series
        and filter_valid_publications(filter_window(feed, window))
        .where(is_series(series))
        .isEmpty()
    ):
        raise MissingSeriesError(
            f"mode {mode!r} needs the series {series}, which has no stamped row from {window}"
        )


def distinct_zones(feed: DataFrame) -> DataFrame:
    """Return the distinct zones in the feed, including those with only unknown series."""
    return feed.select("zone").distinct()


def zone_day_grid(feed: DataFrame, window: Period) -> DataFrame:
    """Return every day of the window for each zone that has a row in it, regardless of series."""
    return expand_to_window_days(distinct_zones(filter_window(feed, window)), window)


def with_factor_row_count(feed: DataFrame) -> DataFrame:
    """Add ``factor_rows``, the number of feed rows that each row represents, if it is missing."""
    return (
        feed
        if "factor_rows" in feed.columns
        else feed.selectExpr("*", "1L AS factor_rows")
    )


def _select_top_ranked(feed: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Return the top rows per key by ``order_by``, including ties, with duplicates counted in ``factor_rows``."""

    def keep_first_rank(df: DataFrame, partition_by: list[str]) -> DataFrame:
        ranked = df.selectExpr(
            "*",
            f"rank() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}) AS place",
        )
        return ranked.where("place = 1").drop("place")

    # Spark applies a rank limit before the window's shuffle, and the partition ID spreads ties across tasks.
    per_task = keep_first_rank(
        with_factor_row_count(feed).selectExpr("*", "spark_partition_id() AS task"),
        [*keys, "task"],
    )
    deduplicated = per_task.groupBy(
        *(name for name in feed.columns if name != "factor_rows")
    ).agg(total("factor_rows"))
    return keep_first_rank(deduplicated, keys)


def top_priority(latest: DataFrame) -> DataFrame:
    """Add each zone-day's minimum ``priority`` to rows already reduced to the latest of their series."""
    return latest.withColumn(
        "top_priority", F.min("priority").over(Window.partitionBy(*ZONE_DAY_KEY))
    )


def latest_revision_counts(feed: DataFrame) -> DataFrame:
    """Return the latest rows per zone, day and known series, with ``factor_rows`` and ``top_priority``.

    A series with no timestamp yields no row, but still counts towards the top priority.
    """
    latest = _select_top_ranked(
        feed.where("priority IS NOT NULL"),
        [*ZONE_DAY_KEY, "priority"],
        "issued_at DESC NULLS LAST",
    )
    return top_priority(latest).where("issued_at IS NOT NULL")


def latest_revision(feed: DataFrame) -> DataFrame:
    """Like :func:`latest_revision_counts`, with one row per feed row."""
    return replicate_rows(checkpoint(latest_revision_counts(feed)), "factor_rows")


def current_values(feed: DataFrame) -> DataFrame:
    """Return the latest row per zone, day and series, breaking timestamp ties by the greatest value.

    The result can be fed back in together with further publications, in any order.
    """
    latest = (
        filter_valid_publications(feed)
        .groupBy(*SERIES_DAY_KEY, "priority")
        .agg(expr("max(struct(issued_at, wkr)) AS newest"))
    )
    return latest.select(*SERIES_DAY_KEY, "newest.issued_at", "newest.wkr", "priority")


def series_values(feed: DataFrame, series: Series | None = None) -> DataFrame:
    """Return the non-null current values of one or all series, without defaulting to the neutral factor."""
    return current_values(feed.where(is_series(series)) if series else feed).where(
        "wkr IS NOT NULL"
    )


def forecast_and_final(feed: DataFrame) -> DataFrame:
    """Return the current ``forecast_wkr`` and ``final_wkr`` per zone and day; either may be null.

    This is a single aggregation, so it runs unchanged on a stream.
    """
    aggregations = (
        expr(
            f"max(IF(priority = {series.priority}, struct(issued_at, wkr), NULL)).wkr"
        ).alias(name)
        for name, series in (
            ("forecast_wkr", FORECAST_SERIES),
            ("final_wkr", FINAL_SERIES),
        )
    )
    return (
        filter_valid_publications(feed)
        .where(is_series(FORECAST_SERIES) | is_series(FINAL_SERIES))
        .groupBy(*ZONE_DAY_KEY)
        .agg(*aggregations)
    )


def _select_zone_day_publications(feed: DataFrame, series: Series | None) -> DataFrame:
    """Return each zone-day's top-ranked rows with row counts; their priority is null where nothing is eligible.

    Rows are ranked by priority first. If the best series has no timestamp, the day has no
    factor: it never falls back to the next series.
    """
    if series:
        feed = feed.withColumn("priority", when(is_series(series), series.priority))
    return _select_top_ranked(
        feed, ZONE_DAY_KEY, "priority ASC NULLS LAST, issued_at DESC NULLS LAST"
    )


def select_series(feed: DataFrame, series: Series | None) -> DataFrame:
    """Select the latest publications, with row counts, of ``series`` or, if None, of each zone-day's best series."""
    return filter_valid_publications(_select_zone_day_publications(feed, series))


def select_best(feed: DataFrame) -> DataFrame:
    """Select the publications that mode ``best`` uses."""
    return select_series(feed, None)


def select_final(feed: DataFrame) -> DataFrame:
    """Select the publications that mode ``cons`` uses."""
    return select_series(feed, FINAL_SERIES)


def select_forecast(feed: DataFrame) -> DataFrame:
    """Select the publications that mode ``prev`` uses."""
    return select_series(feed, FORECAST_SERIES)


def fill_weather_gaps(factors: DataFrame, window: Period) -> DataFrame:
    """Fill each zone's missing days in the window with the neutral factor and a row count of 1."""
    return fill_missing_days(factors, ["zone"], window).fillna(
        {"wkr": NEUTRAL_FACTOR, "factor_rows": 1}
    )


def daily_factor_counts(feed: DataFrame, window: Period, mode: str) -> DataFrame:
    """Return the daily factors with row counts and the ``priority`` and ``issued_at`` selected for each day.

    The result supports incremental updates: resolving it together with new publications and
    their row counts is equivalent to resolving the whole feed.
    """
    columns = (*ZONE_DAY_KEY, "priority", "issued_at", "wkr", "factor_rows")
    selected = _select_zone_day_publications(
        with_factor_row_count(filter_window(feed, window)).selectExpr(*columns),
        parse_mode_series(mode),
    )
    is_published = "priority IS NOT NULL AND issued_at IS NOT NULL"
    factor = expr(
        f"IF({is_published} AND wkr IS NOT NULL, wkr, {NEUTRAL_FACTOR}) AS wkr"
    )
    factor_counts = (
        selected.repartition("zone")
        .groupBy(*ZONE_DAY_KEY, "priority", "issued_at", factor)
        .agg(expr(f"IF({is_published}, sum(factor_rows), 1) AS factor_rows"))
    )
    return fill_weather_gaps(factor_counts, window)


def daily_weather_factors(feed: DataFrame, window: Period, mode: str) -> DataFrame:
    """Return a factor for every day of the window and every zone seen in it, with one row per tied publication."""
    factors = daily_factor_counts(feed, window, mode).select(
        *ZONE_DAY_KEY, "wkr", "factor_rows"
    )
    return replicate_rows(checkpoint(factors), "factor_rows")
