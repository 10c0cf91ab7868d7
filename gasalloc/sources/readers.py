"""Typed views of the raw inputs.

Each reader takes a raw DataFrame, so files, tables and streams share the same cleaning rules.
No reader shuffles or deduplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gasalloc.functions import cleaning, codes
from gasalloc.functions.cleaning import (
    code_as_text,
    measure,
    pad_identifier,
    parse_date_columns,
)
from gasalloc.functions.days import year_month_label
from gasalloc.functions.volumes import is_finite
from gasalloc.periods import Period
from gasalloc.sources import schemas
from gasalloc.sources.scans import conform_to_schema

POINT_ATTRIBUTES = ("station", "vat_id", "treatment", "profile", "annual_volume")
REGISTRY_COLUMNS = ("point_id", *POINT_ATTRIBUTES, "valid_from", "valid_to")


def _point_columns(treatment: Column) -> list[Column]:
    return [
        pad_identifier("pdr", cleaning.POINT_ID_WIDTH).alias("point_id"),
        code_as_text("station").alias("station"),
        pad_identifier("piva", cleaning.VAT_ID_WIDTH).alias("vat_id"),
        treatment.alias("treatment"),
        code_as_text("profilo").alias("profile"),
        measure("consumo_annuo").alias("annual_volume"),
    ]


def clean_registry_columns(
    raw_df: DataFrame, *passthrough_columns: str | Column
) -> DataFrame:
    """Select ``passthrough_columns`` followed by the eight cleaned and typed registry columns."""
    treatment = coalesce(code_as_text("trattamento"), lit(codes.UNDECLARED_TREATMENT))
    typed_df = raw_df.select(
        *passthrough_columns,
        *_point_columns(treatment),
        col("data_inizio").alias("valid_from"),
        col("data_fine").alias("valid_to"),
    )
    return parse_date_columns(typed_df, "valid_from", "valid_to")


def read_points(raw_df: DataFrame, window: Period | None = None) -> DataFrame:
    """Read the registry with validity intervals, keeping only the rows that overlap ``window`` if one is given."""
    raw_df = conform_to_schema(raw_df, schemas.REGISTRY, "the point registry")
    if window is None:
        points = clean_registry_columns(raw_df)
    else:
        candidates = raw_df.where(
            cleaning.may_be_on_or_before("data_inizio", window.end)
            & cleaning.may_be_on_or_after("data_fine", window.start)
        )
        points = clean_registry_columns(candidates).where(
            window.touched_by("valid_from", "valid_to")
        )
    return points.withColumn("treatment_group", codes.treatment_group())


def read_points_snapshot(raw_df: DataFrame) -> DataFrame:
    """Read the registry snapshot, which has no validity dates."""
    points = conform_to_schema(raw_df, schemas.SNAPSHOT, "the snapshot").select(
        *_point_columns(code_as_text("trattamento"))
    )
    return points.withColumn("treatment_group", codes.snapshot_treatment_group())


def _screened(raw_df: DataFrame) -> DataFrame:
    """Return typed registry rows, with the raw row in ``unreadable`` when a date is present but unparseable."""
    raw_df = conform_to_schema(raw_df, schemas.REGISTRY, "the point registry")
    has_date_flags = (
        cleaning.is_not_missing(name).alias(f"has_{name}")
        for name in ("data_inizio", "data_fine")
    )
    typed_df = clean_registry_columns(
        raw_df, struct(*raw_df.columns).alias("raw"), *has_date_flags
    )
    invalid_row_expr = "IF(has_data_inizio AND valid_from IS NULL OR has_data_fine AND valid_to IS NULL, raw, NULL)"
    return typed_df.selectExpr(*REGISTRY_COLUMNS, f"{invalid_row_expr} AS unreadable")


def find_invalid_validity_dates(raw_df: DataFrame) -> DataFrame:
    """Return the raw registry rows in which a validity date is present but unparseable."""
    return _screened(raw_df).where("unreadable IS NOT NULL").select("unreadable.*")


def read_and_flag_points(raw_df: DataFrame, window: Period) -> DataFrame:
    """Return the rows of :func:`read_points` and :func:`find_invalid_validity_dates` in a single pass.

    Rows with an invalid date are flagged by a non-null ``unreadable`` column.
    """
    is_invalid_or_in_window = isnotnull("unreadable") | window.touched_by(
        "valid_from", "valid_to"
    )
    return (
        _screened(raw_df)
        .where(is_invalid_or_in_window)
        .withColumn("treatment_group", codes.treatment_group())
    )


def read_meter_readings(raw_df: DataFrame) -> DataFrame:
    """Read typed meter readings, with the raw row in ``delivered`` and a ``rejection`` reason (null if valid)."""
    raw_df = conform_to_schema(raw_df, schemas.READINGS, "the meter readings")
    readings = raw_df.select(
        "reading_id",
        pad_identifier("pdr", cleaning.POINT_ID_WIDTH).alias("point_id"),
        code_as_text("matricola").alias("meter"),
        col("giorno").alias("gas_day"),
        measure("lettura").alias("total_smc"),
        struct(*raw_df.columns).alias("delivered"),
    )
    rejection_reason = (
        when(~codes.has_point_id(), "no_point_id")
        .when(isnull("gas_day"), "no_day")
        .when(isnull("total_smc") | ~is_finite("total_smc"), "no_total")
        .when(col("total_smc") < 0, "negative_total")
    )
    return parse_date_columns(readings, "gas_day").withColumn(
        "rejection", rejection_reason
    )


def read_meters(raw_df: DataFrame) -> DataFrame:
    """Read the point ID and meter serial number of every registry row."""
    return conform_to_schema(raw_df, schemas.METERS, "the point registry").select(
        pad_identifier("pdr", cleaning.POINT_ID_WIDTH).alias("point_id"),
        code_as_text("matricola").alias("meter"),
    )


def read_updates(raw_df: DataFrame) -> DataFrame:
    """Read correction messages and add a ``rejection`` reason (null if the message can be applied)."""
    raw_df = conform_to_schema(raw_df, schemas.UPDATES, "the correction log")
    messages = clean_registry_columns(
        raw_df, "update_id", "changed_at", "received_at", col("azione").alias("action")
    )
    rejection_reason = (
        when(expr("action IS NULL OR action NOT IN ('U', 'D')"), "unknown_action")
        .when(~codes.has_point_id(), "no_point_id")
        .when(isnull("valid_from"), "no_valid_from")
    )
    return messages.withColumn("rejection", rejection_reason)


def read_profiles(raw_df: DataFrame, window: Period | None = None) -> DataFrame:
    """Read the daily load profile coefficients, dropping rows without a parseable date."""
    profiles = conform_to_schema(raw_df, schemas.PROFILES, "the load profiles").select(
        code_as_text("profilo").alias("profile"),
        col("giorno").alias("gas_day"),
        measure("c_wkr").alias("c_wkr"),
        measure("c_const").alias("c_const"),
    )
    return _parse_and_filter_days(profiles, window).select(
        "profile",
        "gas_day",
        year_month_label().alias("year_month"),
        "c_wkr",
        "c_const",
        codes.usage_type().alias("usage_type"),
    )


def read_weather_feed(raw_df: DataFrame, window: Period | None = None) -> DataFrame:
    """Read the weather publications that have a zone and a parseable date.

    Revision timestamps remain strings and sort lexicographically.
    """
    raw_df = conform_to_schema(raw_df, schemas.WEATHER_FEED, "the weather feed")
    if window is not None:
        raw_df = raw_df.where(
            cleaning.may_be_on_or_after("giorno", window.start)
            & cleaning.may_be_on_or_before("giorno", window.end)
        )
    feed = raw_df.where(cleaning.is_not_missing("zona_climatica")).select(
        cleaning.normalise_zone_code("zona_climatica").alias("zone"),
        col("giorno").alias("gas_day"),
        code_as_text("tipo").alias("kind"),
        code_as_text("v_wkr").alias("slot"),
        code_as_text("data_wkr").alias("issued_at"),
        measure("wkr").alias("wkr"),
        codes.publication_priority("tipo", "v_wkr").alias("priority"),
    )
    return _parse_and_filter_days(feed, window)


def find_invalid_publications(raw_df: DataFrame) -> DataFrame:
    """Return the raw feed rows that can never supply a weather factor, with the first failed check as ``reason``."""
    rejection_reason = (
        when(cleaning.normalise_zone_code("zona_climatica").isNull(), "no_zone")
        .when(isnull("gas_day"), "no_day")
        .when(codes.publication_priority("tipo", "v_wkr").isNull(), "unknown_series")
        .when(code_as_text("data_wkr").isNull(), "no_stamp")
    )
    raw_df = conform_to_schema(raw_df, schemas.WEATHER_FEED, "the weather feed")
    parsed_df = parse_date_columns(
        raw_df.selectExpr("*", "giorno AS gas_day"), "gas_day"
    )
    return parsed_df.select(*raw_df.columns, rejection_reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def read_stations(raw_df: DataFrame, with_observatory: bool = False) -> DataFrame:
    """Read the weather stations, including aliases. Unlike in the feed, zone codes are not normalised."""
    column_mapping = {
        "station": "station",
        "station_fisica": "physical_station",
        "zona_climatica": "zone",
        "osservatorio": "observatory",
    }
    schema = schemas.STATIONS_WITH_OBSERVATORY if with_observatory else schemas.STATIONS
    stations = conform_to_schema(raw_df, schema, "the station table")
    return stations.select(
        *(code_as_text(name).alias(column_mapping[name]) for name in schema.names)
    )


def read_observatory_weather(raw_df: DataFrame) -> DataFrame:
    """Read the measured weather factors per observatory and day. They have no series or revisions."""
    weather = conform_to_schema(
        raw_df, schemas.OBSERVATORY_WEATHER, "the observatory weather"
    ).select(
        code_as_text("osservatorio").alias("observatory"),
        col("giorno").alias("gas_day"),
        measure("wkr").alias("wkr"),
    )
    return _parse_and_filter_days(weather, None)


def read_companies(raw_df: DataFrame) -> DataFrame:
    """Read the VAT ID and company class of each seller in the user's corporate group."""
    companies = conform_to_schema(raw_df, schemas.COMPANIES, "the company table")
    return companies.select(
        pad_identifier("vat_id", cleaning.VAT_ID_WIDTH).alias("vat_id"), "company"
    )


def _parse_and_filter_days(df: DataFrame, window: Period | None) -> DataFrame:
    return parse_date_columns(df, "gas_day").where(
        window.contains("gas_day") if window else isnotnull("gas_day")
    )
