"""DuckDB reference queries for the jobs in ``quality``."""

from gasalloc.plans import common_sql as sql
from gasalloc.plans.allocation_sql import ANOMALY_DETAIL, build_output_queries
from gasalloc.plans.registry_sql import RESOLVE_STATION_ALIASES


def anomaly_kpis(point_days: str) -> str:
    return f"""
        SELECT month, sum(point_rows)::BIGINT AS anomaly_rows, count(*) AS anomalous_points,
               coalesce(sum(volume), 0) AS anomalous_volume
        FROM (SELECT month, point_id, count(*) AS point_rows, avg(annual_volume) AS volume
              FROM ({point_days}) WHERE smc IS NULL OR wkr IS NULL GROUP BY ALL)
        GROUP BY ALL"""


ANOMALY_KPIS_BY_MONTH = anomaly_kpis(sql.POINT_DAYS)

ANOMALY_CAUSES = f"""
    SELECT month, cause, count(*) AS anomaly_rows, count(DISTINCT point_id) AS points
    FROM (SELECT strftime(gas_day, '%Y%m') AS month, point_id,
                 CASE WHEN station IS NULL THEN 'no_station'
                      WHEN station NOT IN (SELECT station FROM ({sql.STATIONS}) WHERE station IS NOT NULL)
                           THEN 'unknown_station'
                      WHEN station NOT IN (SELECT station FROM ({sql.ZONES})) THEN 'alias_station'
                      WHEN zone IS NULL THEN 'no_zone'
                      WHEN wkr IS NULL THEN 'no_weather'
                      WHEN annual_volume IS NULL THEN 'no_volume'
                      ELSE 'no_coefficient' END AS cause
          FROM ({ANOMALY_DETAIL}))
    GROUP BY ALL"""

_ANOMALOUS_DAYS = f"""
    SELECT point_id, gas_day, count(*) AS day_rows, max(annual_volume) AS volume
    FROM ({ANOMALY_DETAIL}) WHERE {sql.HAS_ID} GROUP BY ALL"""

ANOMALY_EPISODES = f"""
    SELECT point_id, min(gas_day) AS episode_from, max(gas_day) AS episode_to, count(*)::INT AS days,
           sum(day_rows)::BIGINT AS anomaly_rows, max(volume) AS annual_volume,
           max(gas_day) = {sql.WINDOW[1]} AS still_open
    FROM ({sql.number_day_runs(_ANOMALOUS_DAYS, "point_id")}) GROUP BY point_id, run"""

SEGMENT_COUNTS = f"""
    SELECT coalesce(d.month, 'ALL') AS month, coalesce(d.company, 'ALL') AS company,
           coalesce(d.bucket, 'ALL') AS bucket, count(*) AS row_count, count(DISTINCT point_id) AS points
    FROM ({sql.POINT_DAYS}) d GROUP BY GROUPING SETS ((d.month, d.company, d.bucket), ())"""

NULL_COUNTS = f"""
    SELECT month, company, count(*) AS row_count, count(*) - count(wkr) AS null_wkr, count(*) - count(smc) AS null_smc
    FROM ({sql.POINT_DAYS}) GROUP BY ALL"""

MULTIPLIED_ALLOCATIONS = f"""
    SELECT gas_day, count(*) AS point_days, count(*) FILTER (copies > 1) AS multiplied_point_days,
           sum(copies - 1)::BIGINT AS extra_rows, round(coalesce(sum(excess) FILTER (copies > 1), 0), 3) AS excess_smc
    FROM (SELECT point_id, gas_day, count(*) AS copies, sum(smc) - max(smc) AS excess
          FROM ({sql.PRICED_DAYS}) WHERE {sql.HAS_ID} GROUP BY ALL)
    GROUP BY ALL"""

_OUTPUTS = build_output_queries("SELECT * FROM point_days")

RECONCILE_OUTPUTS = f"""
    WITH point_days AS ({sql.POINT_DAYS}),
    parts AS (
        SELECT company, gas_day, smc AS detail_smc,
               CASE WHEN treatment_group IS NULL THEN smc END AS unknown_treatment_smc FROM point_days
        UNION ALL BY NAME SELECT company, gas_day, smc AS company_smc FROM ({_OUTPUTS["by_company"]})
        UNION ALL BY NAME SELECT company, gas_day, smc AS station_smc FROM ({_OUTPUTS["by_station"]})
        UNION ALL BY NAME SELECT company, gas_day, smc AS seller_smc FROM ({_OUTPUTS["by_seller_profile"]}))
    SELECT *, greatest(abs(station_smc - detail_smc), abs(seller_smc - detail_smc),
                       abs(company_smc + unknown_treatment_smc - detail_smc))
              <= 0.001 + abs(detail_smc) / 1000000 AS balanced
    FROM (SELECT company, gas_day,
                 {sql.sums("detail_smc", "company_smc", "station_smc", "seller_smc", "unknown_treatment_smc")}
          FROM parts GROUP BY ALL)"""

_ALIASES = f"SELECT station, physical_station, zone FROM ({RESOLVE_STATION_ALIASES}) WHERE status = 'resolved'"

RECOVER_ALIAS_VOLUMES = f"""
    SELECT physical_station, company, month, count(smc) AS recovered_rows, count(*) - count(smc) AS still_anomalous,
           count(DISTINCT point_id) AS points, coalesce(sum(smc), 0) AS recovered_smc
    FROM ({sql.point_days(zones=_ALIASES)}) WHERE physical_station IS NOT NULL GROUP BY ALL"""
