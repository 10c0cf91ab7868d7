"""DuckDB SQL fragments shared by the ``*_sql`` modules. They read the raw tables as views."""

from __future__ import annotations

WINDOW = ("DATE '2024-01-15'", "DATE '2024-03-10'")
FINAL_WINDOW = ("DATE '2023-12-15'", "DATE '2024-03-10'")
GAS_YEAR = ("DATE '2023-10-01'", "DATE '2024-09-30'")

HAS_ID = "point_id <> '00000000000000'"
REGISTRY_COLUMNS = (
    "point_id, station, vat_id, treatment, profile, annual_volume, valid_from, valid_to"
)
BEST_SERIES = "priority = top_priority"
FINAL_SERIES = "kind = 'C' AND slot = 'WKR_18'"
FORECAST_SERIES = "kind = 'I' AND slot = 'WKR_11'"


def text(column: str) -> str:
    return f"CASE WHEN {column} NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan') THEN {column} END"


def number(column: str) -> str:
    # Check for NaN as text: Parquet statistics exclude NaN, so DuckDB would optimize isnan() away.
    return f"CASE WHEN {column}::VARCHAR NOT LIKE '%nan' THEN {column} END"


def day(column: str) -> str:
    digits = f"replace({column}, '-', '')"
    return f"""CASE WHEN regexp_full_match({digits}, '[0-9]{{8}}') AND {digits} NOT LIKE '0000%'
                    THEN try_strptime({digits}, '%Y%m%d')::DATE END"""


def normalize_identifier(column: str, width: int) -> str:
    value = f"coalesce({text(column)}, '0')"
    digits = f"ltrim(regexp_replace({value}, '[.]0$', ''), '0')"
    return f"""CASE WHEN regexp_full_match({value}, '[0-9]+([.]0)?')
                    THEN repeat('0', greatest({width} - length({digits}), 0)) || {digits} ELSE {value} END"""


def unnest_date_range(start_date: str, end_date: str) -> str:
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE"


def sums(*columns: str) -> str:
    return ", ".join(f"coalesce(sum({column}), 0) AS {column}" for column in columns)


def _point_columns(treatment_expr: str) -> str:
    return f"""{normalize_identifier("pdr", 14)} AS point_id, {text("station")} AS station, {normalize_identifier("piva", 11)} AS vat_id,
        {treatment_expr} AS treatment, {text("profilo")} AS profile, {number("consumo_annuo")} AS annual_volume"""


def typed_registry(table: str, extra_columns: str = "") -> str:
    treatment_expr = f"coalesce({text('trattamento')}, 'ND')"
    return f"""SELECT {extra_columns} {_point_columns(treatment_expr)},
        {day("data_inizio")} AS valid_from, {day("data_fine")} AS valid_to FROM {table}"""


def classify_points(
    points: str, default_group_expr: str = "CASE WHEN treatment = 'ND' THEN 'ND' END"
) -> str:
    return f"""
        SELECT p.*, coalesce(c.company, 'wholesale') AS company,
               CASE WHEN treatment = 'Y' THEN 'Y' WHEN treatment IN ('M', 'G') THEN 'GM'
                    ELSE {default_group_expr} END AS treatment_group
        FROM ({points}) p LEFT JOIN company_classes c ON p.vat_id = c.vat_id"""


POINTS = classify_points(typed_registry("delivery_points"))
FALLBACK_POINTS = classify_points(typed_registry("fallback_points"))
SNAPSHOT_POINTS = classify_points(
    f"SELECT {_point_columns(text('trattamento'))} FROM snapshot_points", "'?'"
)
TIMELINES = f"SELECT * FROM ({POINTS}) WHERE {HAS_ID} AND valid_from <= valid_to"

PROFILES = f"""
    SELECT profile, gas_day, strftime(gas_day, '%Y-%m') AS year_month, c_wkr, c_const, left(profile, 1) AS usage_type
    FROM (SELECT {text("profilo")} AS profile, {day("giorno")} AS gas_day,
                 {number("c_wkr")} AS c_wkr, {number("c_const")} AS c_const FROM load_profiles)
    WHERE gas_day IS NOT NULL"""

STATIONS = f"""
    SELECT {text("station")} AS station, {text("station_fisica")} AS physical_station,
           {text("zona_climatica")} AS zone, {text("osservatorio")} AS observatory FROM stations"""
ZONES = f"SELECT station, zone FROM ({STATIONS}) WHERE station = physical_station"
MEASUREMENTS = f"""
    SELECT {text("osservatorio")} AS observatory, {day("giorno")} AS gas_day, {number("wkr")} AS measured
    FROM observatory_weather"""

FEED = f"""
    SELECT * FROM (
        SELECT right({text("zona_climatica")}, 2) AS zone, {day("giorno")} AS gas_day, {text("tipo")} AS kind,
               {text("v_wkr")} AS slot, {text("data_wkr")} AS issued_at, {number("wkr")} AS wkr,
               10 * list_position(['C', 'I', 'P', 'P1', 'P2', 'P3', 'P4', 'P5'], tipo)
                  + list_position(['WKR_18', 'WKR_11'], v_wkr) AS priority
        FROM weather_feed)
    WHERE zone IS NOT NULL AND gas_day IS NOT NULL"""
EARLY_FEED = f"SELECT * FROM ({FEED}) WHERE issued_at < '20240215'"

MESSAGES = f"""
    SELECT *, coalesce(azione IN ('U', 'D') AND {HAS_ID} AND valid_from IS NOT NULL, false) AS accepted
    FROM ({typed_registry("point_updates", "update_id, changed_at, received_at, azione,")})
    QUALIFY row_number() OVER (PARTITION BY update_id) = 1"""


def latest_messages(condition: str = "true") -> str:
    return f"""
        SELECT * FROM ({MESSAGES}) WHERE accepted AND {condition}
        QUALIFY row_number() OVER (PARTITION BY point_id, valid_from ORDER BY changed_at DESC, update_id DESC) = 1"""


def latest(feed: str = FEED) -> str:
    return f"""
        SELECT *, min(priority) OVER (PARTITION BY zone, gas_day) AS top_priority
        FROM ({feed}) WHERE priority IS NOT NULL
        QUALIFY issued_at = max(issued_at) OVER (PARTITION BY zone, gas_day, priority)"""


SERIES_VALUES = f"""
    SELECT zone, gas_day, kind, slot, max(wkr) AS wkr FROM ({latest()}) WHERE wkr IS NOT NULL GROUP BY ALL"""
FORECAST_FINAL_PAIRS = f"""
    SELECT zone, gas_day, x.wkr AS forecast_wkr, y.wkr AS final_wkr
    FROM (SELECT * FROM ({SERIES_VALUES}) WHERE {FORECAST_SERIES}) x
    JOIN (SELECT * FROM ({SERIES_VALUES}) WHERE {FINAL_SERIES}) y USING (zone, gas_day)"""


def zone_days(window: tuple[str, str], feed: str = FEED) -> str:
    return f"""
        SELECT zone, {unnest_date_range(*window)} AS gas_day
        FROM (SELECT DISTINCT zone FROM ({feed}) WHERE gas_day BETWEEN {window[0]} AND {window[1]})"""


def factors(
    series_filter: str = BEST_SERIES, window: tuple[str, str] = WINDOW, feed: str = FEED
) -> str:
    return f"""
        SELECT zone, gas_day, coalesce(wkr, 1) AS wkr
        FROM ({zone_days(window, feed)})
        LEFT JOIN (SELECT * FROM ({latest(feed)}) WHERE {series_filter}) USING (zone, gas_day)"""


def point_days(
    points: str = POINTS,
    daily: str = "",
    window: tuple[str, str] = WINDOW,
    zones: str = ZONES,
) -> str:
    return f"""
        SELECT *, c_wkr * wkr + c_const AS k, c_wkr + c_const AS k_no_wkr,
               k * annual_volume / 100 AS smc, k_no_wkr * annual_volume / 100 AS smc_no_wkr,
               CASE WHEN treatment = 'Y' THEN 'y' ELSE 'gm' END AS bucket, strftime(gas_day, '%Y%m') AS month
        FROM ({points})
        LEFT JOIN ({zones}) USING (station)
        JOIN (SELECT * FROM ({PROFILES}) WHERE gas_day BETWEEN {window[0]} AND {window[1]}) USING (profile)
        LEFT JOIN ({daily or factors(window=window)}) USING (zone, gas_day)
        WHERE gas_day BETWEEN valid_from AND valid_to"""


def monthly_periods(window: tuple[str, str]) -> str:
    return f"""
        SELECT strftime(gas_day, '%Y%m') AS month, min(gas_day) AS month_from, max(gas_day) AS month_to
        FROM (SELECT {unnest_date_range(*window)} AS gas_day) GROUP BY ALL"""


def join_overlapping_months(points: str, window: tuple[str, str]) -> str:
    return f"SELECT * FROM ({monthly_periods(window)}) JOIN ({points}) ON valid_to >= month_from AND valid_from <= month_to"


def registry_with_fallback(window: tuple[str, str]) -> str:
    return f"""
        SELECT * EXCLUDE (month_from, month_to)
                 REPLACE (greatest(valid_from, month_from) AS valid_from, least(valid_to, month_to) AS valid_to)
        FROM (SELECT month, 'primary' AS source, * EXCLUDE (month) FROM ({join_overlapping_months(POINTS, window)})
              UNION ALL
              SELECT month, 'fallback' AS source, * EXCLUDE (month) FROM ({join_overlapping_months(FALLBACK_POINTS, window)}))
        QUALIFY source = max(source) OVER (PARTITION BY month)"""


def final_point_days(window: tuple[str, str]) -> str:
    points = f"SELECT * EXCLUDE (month) FROM ({registry_with_fallback(window)})"
    return point_days(points, factors(FINAL_SERIES, window), window)


def number_day_runs(days_query: str, partition_key: str) -> str:
    """Label runs of consecutive days (gaps and islands); ``days_query`` must have one row per key and ``gas_day``."""
    return f"SELECT *, gas_day - (row_number() OVER (PARTITION BY {partition_key} ORDER BY gas_day))::INT AS run FROM ({days_query})"


POINT_DAYS = point_days()
PRICED_DAYS = f"SELECT * FROM ({POINT_DAYS}) WHERE smc IS NOT NULL"
SNAPSHOT_DAYS = point_days(
    f"SELECT *, {WINDOW[0]} AS valid_from, {WINDOW[1]} AS valid_to FROM ({SNAPSHOT_POINTS})"
)
