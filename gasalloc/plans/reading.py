"""Jobs that read raw inputs into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasalloc.execution import run_concurrently, pin
from gasalloc.operators import registry
from gasalloc.periods import Period
from gasalloc.plans.defaults import FINAL_WINDOW, WINDOW, destination
from gasalloc.runs.loading import add_company_class
from gasalloc.sources.inputs import InputSource, Inputs
from gasalloc.sources.readers import (
    POINT_ATTRIBUTES,
    REGISTRY_COLUMNS,
    find_invalid_validity_dates,
)
from gasalloc.sources.registry_files import audit_files
from gasalloc.sources.sinks import write_csv, write_profile_years
from gasalloc.stores.deliveries import DeliveryStore

_CLASSES = ("company", "treatment_group")


def read_points(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Read the registry with zero-padded IDs, parsed dates, company class and treatment group.

    Rows with an unparseable date are kept with that date set to null, and are also written to quarantine.
    """
    inputs = Inputs.of(spark, data)
    invalid_date_rows = find_invalid_validity_dates(inputs.raw_points())
    points, _ = run_concurrently(
        spark,
        lambda: add_company_class(inputs, inputs.points()),
        lambda: write_csv(invalid_date_rows, destination(spark, output, "quarantine")),
    )
    return points.selectExpr(*REGISTRY_COLUMNS, *_CLASSES)


def read_snapshot_points(spark: SparkSession, data: InputSource) -> DataFrame:
    """Read the registry snapshot, which has no validity dates, with company class and treatment group."""
    inputs = Inputs.of(spark, data)
    return add_company_class(inputs, inputs.snapshot()).selectExpr(
        "point_id", *POINT_ATTRIBUTES, *_CLASSES
    )


def read_profiles(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write the load profiles as one CSV folder per year, the layout runs expect, and read them back."""
    profiles_path = destination(spark, output, "profile_years")
    write_profile_years(Inputs.of(spark, data).raw_profiles_with_year(), profiles_path)
    return Inputs(spark, profiles_path=profiles_path).profiles()


def read_weather_feed(spark: SparkSession, data: InputSource) -> DataFrame:
    """Read the weather feed with zone codes and series priorities."""
    return Inputs.of(spark, data).feed()


def active_in_period(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Return registry rows whose validity overlaps the window. A run over that window reads only these rows."""
    inputs = Inputs.of(spark, data)
    return add_company_class(inputs, inputs.points(window)).selectExpr(
        *REGISTRY_COLUMNS, *_CLASSES
    )


def points_with_zone(spark: SparkSession, data: InputSource) -> DataFrame:
    """Join each registry row to its station's climate zone; the zone is null for an alias or unknown station."""
    inputs = Inputs.of(spark, data)
    points, zones = run_concurrently(
        spark,
        lambda: add_company_class(inputs, inputs.points()),
        lambda: pin(registry.physical_stations(inputs.stations())),
    )
    return registry.attach_zone(points, zones).selectExpr(
        *REGISTRY_COLUMNS, *_CLASSES, "zone"
    )


def registry_with_fallback(
    spark: SparkSession, data: InputSource, window: Period = FINAL_WINDOW
) -> DataFrame:
    """Return the registry rows a final run uses in each month, tagged with their source (primary or fallback)."""
    inputs = Inputs.of(spark, data)
    monthly_points = registry.registry_with_fallback(
        inputs.points(window), inputs.fallback(window), window
    )
    return add_company_class(inputs, monthly_points).selectExpr(
        "month", "source", *REGISTRY_COLUMNS, *_CLASSES
    )


def ingest_registry_csv(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Ingest registry CSV files with varying headers into one typed table, quarantining invalid lines."""
    store = DeliveryStore(spark, destination(spark, output, "deliveries"))
    store.load(Inputs.of(spark, data).registry_lines())
    return store.read()


def registry_csv_audit(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count each registry file's accepted lines and its rejected lines by reason."""
    return audit_files(Inputs.of(spark, data).registry_lines())
