"""Schemas listing the required columns of each raw input. Extra columns are ignored."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_NUMBER = DoubleType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_POINT_FIELDS = dict(
    pdr=_TEXT,
    station=_TEXT,
    piva=_TEXT,
    trattamento=_TEXT,
    profilo=_TEXT,
    consumo_annuo=_NUMBER,
)
_VALIDITY_FIELDS = dict(data_inizio=_TEXT, data_fine=_TEXT)

SNAPSHOT = _schema(**_POINT_FIELDS)
REGISTRY = _schema(**_POINT_FIELDS, **_VALIDITY_FIELDS)
METERS = _schema(pdr=_TEXT, matricola=_TEXT)
UPDATES = _schema(
    update_id=LongType(),
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    azione=_TEXT,
    **_POINT_FIELDS,
    **_VALIDITY_FIELDS,
)
REGISTRY_LINES = _schema(file_name=_TEXT, line_no=LongType(), line_text=_TEXT)
READINGS = _schema(
    reading_id=LongType(), pdr=_TEXT, matricola=_TEXT, giorno=_TEXT, lettura=_NUMBER
)
WEATHER_FEED = _schema(
    zona_climatica=_TEXT,
    giorno=_TEXT,
    tipo=_TEXT,
    v_wkr=_TEXT,
    data_wkr=_TEXT,
    wkr=_NUMBER,
)
PROFILES = _schema(profilo=_TEXT, giorno=_TEXT, c_wkr=_NUMBER, c_const=_NUMBER)
PROFILES_WITH_YEAR = StructType([*PROFILES, StructField("anno", IntegerType())])
STATIONS = _schema(station=_TEXT, station_fisica=_TEXT, zona_climatica=_TEXT)
STATIONS_WITH_OBSERVATORY = StructType([*STATIONS, StructField("osservatorio", _TEXT)])
OBSERVATORY_WEATHER = _schema(osservatorio=_TEXT, giorno=_TEXT, wkr=_NUMBER)
COMPANIES = _schema(vat_id=_TEXT, company=_TEXT)

# Alternative source column names: profile and observatory files name the day column "date".
COLUMN_ALIASES = {"giorno": "date"}
