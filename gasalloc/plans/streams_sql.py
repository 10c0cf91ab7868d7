"""DuckDB reference queries for the jobs in ``streams``, computing their final tables from the full input."""

from gasalloc.plans import common_sql as sql
from gasalloc.plans.allocation_sql import AGGREGATE_BY_COMPANY

STREAM_BEST_FACTORS = sql.factors()
STREAM_COMPANY_VOLUMES = AGGREGATE_BY_COMPANY

STREAM_ZONE_VOLUMES = f"""
    SELECT zone, gas_day, {sql.sums("smc", "smc_no_wkr")}, count(*) AS row_count
    FROM ({sql.POINT_DAYS}) WHERE wkr IS NOT NULL GROUP BY ALL"""

STREAM_FORECAST_DEVIATIONS = f"""
    SELECT *, round(final_wkr - forecast_wkr, 6) AS deviation
    FROM ({sql.FORECAST_FINAL_PAIRS}) WHERE abs(deviation) > 0.05"""

STREAM_REGISTRY_STATE = f"""
    WITH winners AS ({sql.latest_messages()})
    SELECT {sql.REGISTRY_COLUMNS}, update_id, changed_at, false AS deleted FROM winners WHERE azione = 'U'
    UNION ALL BY NAME
    SELECT point_id, valid_from, update_id, changed_at, true AS deleted FROM winners WHERE azione = 'D'"""

STREAM_UPDATE_COUNTS = f"""
    SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS messages,
           count(*) FILTER (accepted AND azione = 'U') AS upserts,
           count(*) FILTER (accepted AND azione = 'D') AS deletes,
           count(*) FILTER (NOT accepted) AS rejected,
           count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late
    FROM ({sql.MESSAGES}) GROUP BY ALL"""

STREAM_UPDATE_ALERTS = f"""
    SELECT * FROM (
        SELECT update_id, changed_at, point_id, vat_id,
               CASE WHEN valid_to IS NULL OR valid_to < valid_from THEN 'validity'
                    WHEN NOT EXISTS (FROM ({sql.PROFILES}) f WHERE f.profile = m.profile) THEN 'profile'
                    WHEN NOT EXISTS (FROM ({sql.ZONES}) z WHERE z.station = m.station AND zone IS NOT NULL)
                         THEN 'station'
                    WHEN annual_volume IS NULL THEN 'volume' END AS problem
        FROM ({sql.MESSAGES}) m WHERE accepted AND azione = 'U')
    WHERE problem IS NOT NULL"""

STREAM_CORRECTION_BURSTS = f"""
    WITH paused AS (
        SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY point_id ORDER BY changed_at)
                               + INTERVAL 30 MINUTES AS opens
        FROM ({sql.MESSAGES}) WHERE accepted)
    SELECT point_id, min(changed_at) AS burst_start, max(changed_at) AS burst_end, count(*) AS messages,
           min(valid_from) AS reallocate_from
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY point_id ORDER BY changed_at) AS burst FROM paused)
    GROUP BY point_id, burst"""
