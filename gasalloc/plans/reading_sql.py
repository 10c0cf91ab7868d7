"""DuckDB reference queries for the jobs in ``reading``."""

from gasalloc.plans import common_sql as sql

READ_POINTS = sql.POINTS
READ_SNAPSHOT_POINTS = sql.SNAPSHOT_POINTS
READ_PROFILES = sql.PROFILES
READ_WEATHER_FEED = sql.FEED
ACTIVE_IN_PERIOD = f"SELECT * FROM ({sql.POINTS}) WHERE valid_to >= {sql.WINDOW[0]} AND valid_from <= {sql.WINDOW[1]}"
POINTS_WITH_ZONE = f"SELECT p.*, z.zone FROM ({sql.POINTS}) p LEFT JOIN ({sql.ZONES}) z USING (station)"
REGISTRY_WITH_FALLBACK = sql.registry_with_fallback(sql.FINAL_WINDOW)

_REQUIRED_COLUMNS = (
    "pdr",
    "station",
    "piva",
    "trattamento",
    "profilo",
    "consumo_annuo",
    "data_inizio",
    "data_fine",
)
_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_NUMBER_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_HEADER_OK = " AND ".join(
    f"len(list_filter(names, lambda name: name = '{column}')) = 1"
    for column in _REQUIRED_COLUMNS
)
_VALUES = ", ".join(
    f"fields[list_position(names, '{column}')] AS {column}"
    for column in _REQUIRED_COLUMNS
)
_HAS_INVALID_DATE = " OR ".join(
    f"({sql.text(column)} IS NOT NULL AND {sql.day(column)} IS NULL)"
    for column in _REQUIRED_COLUMNS[-2:]
)

VALIDATED_LINES = f"""
    WITH parsed AS (
        SELECT *, CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279)) THEN substr(line_text, 2)
                       ELSE line_text END AS body,
               CASE WHEN regexp_full_match(body || ',', '(?:(?:{_FIELD_PATTERN}),)+') THEN list_transform(
                   regexp_extract_all(body || ',', '({_FIELD_PATTERN}),', 1),
                   lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               ) END AS fields
        FROM registry_lines),
    headers AS (
        SELECT file_name, list_transform(fields, lambda name: lower(name)) AS names FROM parsed WHERE line_no = 1),
    cells AS (
        SELECT *, coalesce({_HEADER_OK}, false) AS header_ok, {_VALUES} FROM parsed LEFT JOIN headers USING (file_name))
    SELECT *, CASE WHEN line_no = 1 THEN NULL
                   WHEN NOT header_ok THEN 'header'
                   WHEN coalesce(line_text, '') = '' THEN 'blank'
                   WHEN len(fields) IS DISTINCT FROM len(names) THEN 'shape'
                   WHEN NOT regexp_full_match({sql.text("consumo_annuo")}, '{_NUMBER_PATTERN}') THEN 'number'
                   WHEN {_HAS_INVALID_DATE} THEN 'date'
                   ELSE 'accepted' END AS outcome
    FROM cells"""

INGEST_REGISTRY_CSV = sql.typed_registry(
    f"""(SELECT * REPLACE (try_cast(consumo_annuo AS DOUBLE) AS consumo_annuo)
         FROM ({VALIDATED_LINES}) WHERE outcome = 'accepted')""",
    "file_name, line_no,",
)

REGISTRY_CSV_AUDIT = f"""
    SELECT file_name, header_ok, count(outcome) AS data_lines,
           count(*) FILTER (outcome = 'accepted') AS accepted, count(*) FILTER (outcome = 'header') AS bad_header,
           count(*) FILTER (outcome = 'blank') AS blank, count(*) FILTER (outcome = 'shape') AS bad_shape,
           count(*) FILTER (outcome = 'number') AS bad_number, count(*) FILTER (outcome = 'date') AS bad_date
    FROM ({VALIDATED_LINES}) GROUP BY ALL"""
