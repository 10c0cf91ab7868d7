"""A job's input paths, with accessors that load them as typed DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gasalloc import filesystem
from gasalloc.periods import Period
from gasalloc.sources import readers, schemas
from gasalloc.sources.scans import scan_profile_years, scan_table

# Default name of each input in a data folder, without the ".parquet" or ".csv" extension.
TABLE_NAMES = {
    "points_path": "delivery_points",
    "fallback_path": "fallback_points",
    "snapshot_path": "snapshot_points",
    "updates_path": "point_updates",
    "registry_lines_path": "registry_lines",
    "readings_path": "meter_readings",
    "weather_path": "weather_feed",
    "profiles_path": "load_profiles",
    "stations_path": "stations",
    "observatory_weather_path": "observatory_weather",
    "companies_path": "company_classes",
}


@dataclass(frozen=True)
class Inputs:
    """Paths to the CSV or Parquet input tables. A job reads only the tables it needs.

    ``weather_before`` is a revision timestamp or a yyyyMMdd date. Publications issued at or
    after this cutoff are excluded, so that a past run can be reproduced.
    """

    spark: SparkSession
    points_path: str | None = None
    fallback_path: str | None = None
    snapshot_path: str | None = None
    updates_path: str | None = None
    registry_lines_path: str | None = None
    readings_path: str | None = None
    weather_path: str | None = None
    profiles_path: str | None = None
    stations_path: str | None = None
    observatory_weather_path: str | None = None
    companies_path: str | None = None
    weather_before: str | None = None
    _scans: dict[tuple[str, ...], DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Discover the input tables in ``folder`` by their default names."""
        entries = set(
            filesystem.list_names(
                spark, folder, "{" + ",".join(TABLE_NAMES.values()) + "}*"
            )
        )
        paths = {
            path_attr: filesystem.join_path(folder, table + suffix)
            for path_attr, table in TABLE_NAMES.items()
            for suffix in ("", ".csv", ".parquet")
            if table + suffix in entries
        }
        return cls(spark, **paths)

    @classmethod
    def of(cls, spark: SparkSession, source: InputSource) -> Inputs:
        """Resolve a job's inputs from either a folder path or an existing ``Inputs`` instance."""
        return source if isinstance(source, Inputs) else cls.in_folder(spark, source)

    def description(self) -> dict[str, str]:
        """Return the configured settings for the run metadata."""
        return {
            name: getattr(self, name)
            for name in (*TABLE_NAMES, "weather_before")
            if getattr(self, name)
        }

    def _location(self, path_attr: str) -> str:
        if getattr(self, path_attr) is None:
            raise ValueError(
                f"this job needs the {TABLE_NAMES[path_attr]} table, but has no {path_attr}"
            )
        return getattr(self, path_attr)

    def _scan(self, path_attr: str, schema: StructType) -> DataFrame:
        """Return a memoized table scan, so that all steps of a job see the same files."""
        cache_key = (path_attr, *schema.names)
        if cache_key not in self._scans:
            self._scans[cache_key] = scan_table(
                self.spark, self._location(path_attr), schema
            )
        return self._scans[cache_key]

    def raw_points(self) -> DataFrame:
        return self._scan("points_path", schemas.REGISTRY)

    def raw_fallback(self) -> DataFrame:
        return self._scan("fallback_path", schemas.REGISTRY)

    def raw_updates(self) -> DataFrame:
        return self._scan("updates_path", schemas.UPDATES)

    def raw_feed(self) -> DataFrame:
        return self._scan("weather_path", schemas.WEATHER_FEED)

    def raw_profiles_with_year(self) -> DataFrame:
        return self._scan("profiles_path", schemas.PROFILES_WITH_YEAR)

    def registry_lines(self) -> DataFrame:
        return self._scan("registry_lines_path", schemas.REGISTRY_LINES)

    def points(self, window: Period | None = None) -> DataFrame:
        return readers.read_points(self.raw_points(), window)

    def fallback(self, window: Period | None = None) -> DataFrame:
        return readers.read_points(self.raw_fallback(), window)

    def snapshot(self) -> DataFrame:
        return readers.read_points_snapshot(
            self._scan("snapshot_path", schemas.SNAPSHOT)
        )

    def meters(self) -> DataFrame:
        """Return the point IDs and meter serial numbers from both registries."""
        primary, fallback = (
            self._scan(path_attr, schemas.METERS)
            for path_attr in ("points_path", "fallback_path")
        )
        return readers.read_meters(primary.unionByName(fallback))

    def readings(self) -> DataFrame:
        return readers.read_meter_readings(
            self._scan("readings_path", schemas.READINGS)
        )

    def updates(self) -> DataFrame:
        return readers.read_updates(self.raw_updates())

    def feed(self, window: Period | None = None) -> DataFrame:
        feed = readers.read_weather_feed(self.raw_feed(), window)
        return (
            feed.where(feed.issued_at < self.weather_before)
            if self.weather_before
            else feed
        )

    def profiles(self, window: Period | None = None) -> DataFrame:
        return readers.read_profiles(
            scan_profile_years(self.spark, self._location("profiles_path"), window),
            window,
        )

    def stations(self, with_observatory: bool = False) -> DataFrame:
        schema = (
            schemas.STATIONS_WITH_OBSERVATORY if with_observatory else schemas.STATIONS
        )
        return readers.read_stations(
            self._scan("stations_path", schema), with_observatory
        )

    def observatory_weather(self) -> DataFrame:
        return readers.read_observatory_weather(
            self._scan("observatory_weather_path", schemas.OBSERVATORY_WEATHER)
        )

    def companies(self) -> DataFrame:
        return readers.read_companies(self._scan("companies_path", schemas.COMPANIES))


InputSource = str | Inputs
