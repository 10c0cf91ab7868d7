"""Build small input tables for tests. All codes, VAT numbers and volumes are synthetic."""

from __future__ import annotations

import csv
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gasalloc.periods import Period
from gasalloc.sources import schemas

_REGISTRY = to_arrow_schema(schemas.REGISTRY).append(pa.field("matricola", pa.string()))
SCHEMAS = {
    "delivery_points": _REGISTRY,
    "fallback_points": _REGISTRY,
    "snapshot_points": to_arrow_schema(schemas.SNAPSHOT),
    "point_updates": to_arrow_schema(schemas.UPDATES),
    "registry_lines": to_arrow_schema(schemas.REGISTRY_LINES),
    "meter_readings": to_arrow_schema(schemas.READINGS),
    "weather_feed": to_arrow_schema(schemas.WEATHER_FEED),
    "load_profiles": to_arrow_schema(schemas.PROFILES_WITH_YEAR),
    "stations": to_arrow_schema(schemas.STATIONS_WITH_OBSERVATORY),
    "observatory_weather": to_arrow_schema(schemas.OBSERVATORY_WEATHER),
    "company_classes": to_arrow_schema(schemas.COMPANIES),
}


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    """Write one Parquet file, filling missing trailing columns with nulls."""
    schema = SCHEMAS[table]
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for table in SCHEMAS | tables:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_csv_file(path: Path, header: list[str], rows: list[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given column expressions (default: all columns) as tuples, sorted with nulls first."""
    rows = [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def point(
    pdr="1",
    first="20240101",
    last="20241231",
    station="101",
    vat="11",
    profile="C1",
    volume=1000.0,
    meter=None,
):
    return (pdr, station, vat, "Y", profile, volume, first, last, meter)


def message(update_id, minute, action="U", late_hours=0, **fields):
    changed_at = datetime(2024, 1, 1) + timedelta(minutes=minute)
    return (
        update_id,
        changed_at,
        changed_at + timedelta(hours=late_hours),
        action,
        *point(**fields)[:8],
    )


# A four-day example small enough to verify the allocation by hand.
EXAMPLE_WINDOW = Period.parse("2020-01-30", "2020-02-02")
_EXAMPLE_DAYS = ["2020-01-30", "2020-01-31", "2020-02-01", "2020-02-02"]
EXAMPLE = {
    "load_profiles": [
        *(("C1", day, 0.5, 0.25, 2020) for day in ["2020-01-29", *_EXAMPLE_DAYS]),
        *(("T1", day, 0.0, 0.5, 2020) for day in _EXAMPLE_DAYS),
    ],
    "weather_feed": [
        ("Z11", "20200130", "C", "WKR_18", "20200131", 1.25),
        ("Z11", "20200130", "C", "WKR_18", "20200201", 1.5),
        ("Z11", "20200130", "I", "WKR_11", "20200130", 0.75),
        ("Z11", "20200131", "I", "WKR_11", "20200131", 0.5),
        ("Z11", "20200131", "I", "WKR_18", "20200131", 2.0),
        ("Z11", "20200201", "P1", "WKR_11", "20200130", 1.25),
        ("Z12", "20200130", "X", "WKR_18", "20200130", 3.0),
        ("Z13", "20200129", "C", "WKR_18", "20200130", 1.5),
    ],
    "stations": [
        ("101", "101", "11", "A"),
        ("102", "102", "12", "B"),
        ("103", "103", "13"),
        ("104", "101", "11", "A"),
    ],
    "company_classes": [
        ("00000000011", "parent"),
        ("00000000022", "affiliate"),
        ("00000000033", "affiliate"),
    ],
    "delivery_points": [
        ("1", "101", "11", "Y", "C1", 1000.0, "20200101", "20201231"),
        ("2", "102", "22", "M", "T1", 2000.0, "20200131", "20200201"),
        ("3", "103", "99", "G", "C1", 400.0, "20200101", "20200131"),
        ("4", "104", None, None, "C1", 800.0, "20200202", "20201231"),
        ("5", "101", "11", "Z", "C1", 200.0, "20200130", "20200130"),
        ("6", "101", "33", "Y", "C1", None, "20200201", "20200201"),
        ("7", "101", "11", "Y", "ZZ", 500.0, "20200101", "20201231"),
        ("8", "101", "11", "Y", "C1", 600.0, "20200101", None),
    ],
}
