"""DuckDB SQL equivalents of the jobs in ``weather``."""

from gasalloc.plans import common_sql as sql

_NAMED_SERIES = "kind = 'P1' AND slot = 'WKR_11'"


def _build_selection_query(
    series_filter: str, window: tuple[str, str] = sql.WINDOW
) -> str:
    return f"""
        SELECT * EXCLUDE (top_priority), count(*) AS factor_rows
        FROM ({sql.latest()}) WHERE {series_filter} AND gas_day BETWEEN {window[0]} AND {window[1]} GROUP BY ALL"""


ZONE_DAY_GRID = sql.zone_days(sql.WINDOW)
SELECT_BEST = _build_selection_query(sql.BEST_SERIES)
SELECT_FINAL = _build_selection_query(sql.FINAL_SERIES, sql.FINAL_WINDOW)
SELECT_FORECAST = _build_selection_query(sql.FORECAST_SERIES)
SELECT_SERIES = _build_selection_query(_NAMED_SERIES)

DAILY_FACTORS_BEST = sql.factors()
DAILY_FACTORS_FINAL = sql.factors(sql.FINAL_SERIES, sql.FINAL_WINDOW)
DAILY_FACTORS_FORECAST = sql.factors(sql.FORECAST_SERIES)
DAILY_FACTORS_NAMED_SERIES = sql.factors(_NAMED_SERIES)
LATEST_REVISIONS = sql.latest()

SERIES_HORIZON = f"""
    SELECT *, max(last_day) OVER (PARTITION BY kind, slot) AS series_last_day,
           (series_last_day - last_day)::INT AS days_behind
    FROM (SELECT kind, slot, zone, min(gas_day) AS first_day, max(gas_day) AS last_day, count(DISTINCT gas_day) AS days
          FROM ({LATEST_REVISIONS}) GROUP BY ALL)"""

TIED_FACTOR_AUDIT = f"""
    SELECT zone, gas_day, kind, slot, issued_at, count(*) AS tied_rows,
           min(coalesce(wkr, 1)) AS min_wkr, max(coalesce(wkr, 1)) AS max_wkr,
           min_wkr <> max_wkr AS conflicting, bool_or({sql.BEST_SERIES}) AS used_by_best
    FROM ({LATEST_REVISIONS}) GROUP BY zone, gas_day, kind, slot, issued_at HAVING count(*) > 1"""

_GAP_DAYS = f"""
    SELECT zone, gas_day, count(wkr) > 0 AS coverable
    FROM ({sql.zone_days(sql.FINAL_WINDOW)}) LEFT JOIN ({sql.SERIES_VALUES}) USING (zone, gas_day)
    GROUP BY zone, gas_day HAVING count(*) FILTER ({sql.FINAL_SERIES}) = 0"""

WEATHER_GAP_RUNS = f"""
    SELECT zone, min(gas_day) AS gap_from, max(gas_day) AS gap_to, count(*)::INT AS days,
           (count(*) FILTER (coverable))::INT AS coverable_days
    FROM ({sql.number_day_runs(_GAP_DAYS, "zone")}) GROUP BY zone, run"""

FORECAST_ACCURACY = f"""
    SELECT zone, kind, slot, count(*) AS days, round(avg(wkr - final_wkr), 9) AS bias,
           avg(abs(wkr - final_wkr)) AS mae, sqrt(avg((wkr - final_wkr) ** 2)) AS rmse
    FROM ({sql.SERIES_VALUES})
    JOIN (SELECT zone, gas_day, wkr AS final_wkr FROM ({sql.SERIES_VALUES}) WHERE {sql.FINAL_SERIES})
         USING (zone, gas_day)
    WHERE NOT ({sql.FINAL_SERIES}) GROUP BY ALL"""

WEATHER_REVISION_STATS = f"""
    WITH revisions AS (
        SELECT zone, gas_day, kind, slot, issued_at, max(wkr) AS wkr FROM ({sql.FEED})
        WHERE priority IS NOT NULL AND issued_at IS NOT NULL AND wkr IS NOT NULL GROUP BY ALL),
    steps AS (
        SELECT *, abs(wkr - lag(wkr) OVER backwards) AS step,
               min(wkr) OVER backwards = max(wkr) OVER backwards AS settled
        FROM revisions WINDOW backwards AS (PARTITION BY zone, gas_day, kind, slot ORDER BY issued_at DESC))
    SELECT zone, gas_day, kind, slot, count(*) AS revisions, arg_min(wkr, issued_at) AS first_wkr,
           arg_max(wkr, issued_at) AS last_wkr, max(step) AS largest_step,
           min(issued_at) FILTER (settled) AS settled_at
    FROM steps GROUP BY ALL"""

FACTOR_TABLE_UPSERT = f"""
    SELECT zone, gas_day, kind, slot, issued_at, max(wkr) AS wkr FROM ({LATEST_REVISIONS}) GROUP BY ALL"""
