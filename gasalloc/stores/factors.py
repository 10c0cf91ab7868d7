"""Storage for the current weather factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasalloc.execution import run_concurrently
from gasalloc.filesystem import join_path
from gasalloc.operators.segments import union_segments
from gasalloc.operators.weather import current_values
from gasalloc.sources.readers import read_weather_feed, find_invalid_publications
from gasalloc.sources.tables import KeyedTable, VersionedTable


class FactorStore:
    """Stores the latest value per zone, day and series, regardless of load order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._factors = VersionedTable(spark, join_path(folder, "factors"))
        self._quarantine = KeyedTable(
            spark, join_path(folder, "quarantine"), lambda df: df.distinct()
        )

    def merge(self, raw_feed: DataFrame) -> None:
        factors = current_values(
            union_segments(self._factors.read(), read_weather_feed(raw_feed))
        )
        rejected = find_invalid_publications(raw_feed)
        run_concurrently(
            self._spark,
            lambda: self._factors.commit(factors),
            lambda: self._quarantine.upsert(rejected),
        )

    def read(self) -> DataFrame:
        return self._factors.read().drop("priority")

    def quarantined(self) -> DataFrame | None:
        """Return the distinct invalid feed rows, each with its ``reason``."""
        return self._quarantine.read()
