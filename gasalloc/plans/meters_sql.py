"""DuckDB reference queries for the jobs in ``meters``."""

from gasalloc.plans import common_sql as sql

_VALID_READINGS = f"""
    SELECT * FROM (SELECT reading_id, {sql.normalize_identifier("pdr", 14)} AS point_id, {sql.text("matricola")} AS meter,
                          {sql.day("giorno")} AS gas_day, {sql.number("lettura")} AS total FROM meter_readings)
    WHERE {sql.HAS_ID} AND gas_day IS NOT NULL AND isfinite(total) AND total >= 0"""

METER_READING_INTERVALS = f"""
    WITH daily AS ({_VALID_READINGS} QUALIFY row_number() OVER (PARTITION BY point_id, gas_day ORDER BY reading_id DESC) = 1)
    SELECT b.point_id, a.gas_day + 1 AS interval_from, b.gas_day AS interval_to, (b.gas_day - a.gas_day)::INT AS days,
           CASE WHEN a.meter <> b.meter THEN 'meter_change' WHEN b.total < a.total THEN 'backwards'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN b.total - a.total END AS measured_smc
    FROM daily b ASOF JOIN daily a ON a.point_id = b.point_id AND b.gas_day > a.gas_day"""

_METERED_DAYS = f"""
    SELECT * REPLACE (coalesce(allocated_smc, 0) AS allocated_smc)
    FROM (SELECT *, {sql.unnest_date_range("interval_from", "interval_to")} AS gas_day FROM ({METER_READING_INTERVALS})
          WHERE status = 'ok' AND interval_from >= {sql.GAS_YEAR[0]} AND interval_to <= {sql.GAS_YEAR[1]})
    LEFT JOIN (SELECT point_id, gas_day, max(vat_id) AS vat_id, sum(smc) AS allocated_smc, avg(k) AS share,
                      max(annual_volume) AS volume
               FROM ({sql.final_point_days(sql.GAS_YEAR)}) GROUP BY ALL) USING (point_id, gas_day)"""

METER_READING_ADJUSTMENTS = f"""
    SELECT point_id, gas_day, interval_from, interval_to, vat_id, allocated_smc,
           (measured_smc - sum(allocated_smc) OVER own)
           * CASE WHEN sum(abs(allocated_smc)) OVER own = 0 THEN 1 / days
                  ELSE abs(allocated_smc) / sum(abs(allocated_smc)) OVER own END AS adjustment_smc
    FROM ({_METERED_DAYS}) WINDOW own AS (PARTITION BY point_id, interval_from)"""

ANNUAL_VOLUME_FROM_READINGS = f"""
    SELECT * EXCLUDE (registry_volume),
           CASE WHEN year_percent > 0 THEN 100 * measured_smc / year_percent END AS metered_volume, registry_volume
    FROM (SELECT point_id, count(*)::INT AS days, max(gas_day) AS last_day,
                 sum(measured_smc) FILTER (gas_day = interval_to) AS measured_smc, sum(share) AS year_percent,
                 arg_max_null(volume, gas_day) AS registry_volume
          FROM (FROM ({_METERED_DAYS}) QUALIFY count(share) OVER (PARTITION BY point_id, interval_from) = days)
          GROUP BY point_id)"""

OVERDUE_METER_READINGS = f"""
    SELECT point_id, vat_id, treatment, last_read,
           ({sql.WINDOW[1]} - coalesce(last_read, since) - term)::INT AS days_overdue
    FROM (SELECT * FROM ({sql.TIMELINES}) JOIN (VALUES ('G', 7), ('M', 45), ('Y', 400)) terms(treatment, term)
          USING (treatment) WHERE {sql.WINDOW[1]} BETWEEN valid_from AND valid_to
          QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY term, vat_id) = 1)
    JOIN (SELECT point_id, min(valid_from) AS since FROM ({sql.TIMELINES}) GROUP BY ALL) USING (point_id)
    LEFT JOIN (SELECT point_id, max(gas_day) AS last_read FROM ({_VALID_READINGS}) WHERE gas_day <= {sql.WINDOW[1]}
               GROUP BY ALL) USING (point_id)
    WHERE days_overdue > 0"""
