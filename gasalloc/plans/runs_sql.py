"""DuckDB reference queries for the jobs in ``runs``."""

from gasalloc.plans import common_sql as sql
from gasalloc.plans.allocation_sql import AGGREGATE_BY_COMPANY, build_output_queries
from gasalloc.plans.quality_sql import anomaly_kpis
from gasalloc.plans.reading_sql import INGEST_REGISTRY_CSV, VALIDATED_LINES
from gasalloc.plans.registry_sql import unallocated_rows_sql

_FINAL_POINT_DAYS = sql.final_point_days(sql.FINAL_WINDOW)

ALLOCATION_RUN_FINAL = f"WITH point_days AS ({_FINAL_POINT_DAYS})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS output_name, strftime(gas_day, '%Y%m') AS month, count(*) AS row_count,
           {sql.sums("smc", "annual_volume")}
    FROM ({query}) GROUP BY ALL"""
    for name, query in build_output_queries("SELECT * FROM point_days").items()
)

ALLOCATION_RUN_FORECAST = build_output_queries(
    sql.point_days(daily=sql.factors(sql.FORECAST_SERIES))
)["by_company"]

RUN_CONTROL_TOTALS = f"""
    WITH point_days AS ({_FINAL_POINT_DAYS}),
    described AS (FROM point_days UNION ALL SELECT * REPLACE ('ALL' AS company, 'ALL' AS bucket) FROM point_days),
    parts AS (
        SELECT month, company, bucket, 1 AS one, wkr, smc FROM described
        UNION ALL BY NAME
        SELECT month, company, bucket, point_id, avg(annual_volume) AS anomalous_volume
        FROM described WHERE smc IS NULL OR wkr IS NULL GROUP BY ALL
        UNION ALL BY NAME SELECT month, 'ALL' AS company, 'ALL' AS bucket FROM ({sql.monthly_periods(sql.FINAL_WINDOW)}))
    SELECT month, company, bucket, source, count(one) AS row_count, count(one) - count(wkr) AS null_wkr,
           count(one) - count(smc) AS null_smc, {sql.sums("smc")}, count(point_id) AS anomalous_points,
           {sql.sums("anomalous_volume")}
    FROM parts JOIN (SELECT DISTINCT month, source FROM ({sql.registry_with_fallback(sql.FINAL_WINDOW)})) USING (month)
    GROUP BY ALL"""

ALLOCATE_DELIVERED_FILES = f"""
    WITH accepted AS ({sql.classify_points(INGEST_REGISTRY_CSV)})
    SELECT file_name, line_no,
           CASE WHEN lines.outcome <> 'accepted' THEN lines.outcome WHEN reason IS NOT NULL THEN reason
                WHEN valid_to < {sql.WINDOW[0]} OR valid_from > {sql.WINDOW[1]} THEN 'outside_window'
                WHEN priced < made THEN 'anomalous' ELSE 'allocated' END AS outcome,
           coalesce(made, 0) AS detail_rows, coalesce(made - priced, 0) AS anomaly_rows, coalesce(volume, 0) AS smc
    FROM ({VALIDATED_LINES}) lines
    LEFT JOIN accepted USING (file_name, line_no)
    LEFT JOIN ({unallocated_rows_sql("FROM accepted", "file_name, line_no")}) USING (file_name, line_no)
    LEFT JOIN (SELECT file_name, line_no, count(*) AS made, count(smc) AS priced, sum(smc) AS volume
               FROM ({sql.point_days("FROM accepted")}) GROUP BY ALL) USING (file_name, line_no)
    WHERE line_no <> 1"""

ALLOCATION_RUN_RESUME = f"""
    SELECT month, company, count(*) AS detail_rows, count(*) - count(smc) AS anomaly_rows, {sql.sums("smc")},
           CASE WHEN month = '202401' THEN 1 ELSE 2 END AS attempt
    FROM ({sql.POINT_DAYS}) GROUP BY ALL"""

_EARLY_BY_COMPANY = build_output_queries(
    sql.point_days(daily=sql.factors(feed=sql.EARLY_FEED))
)["by_company"]

ALLOCATION_RERUN_LATE_WEATHER = f"""
    SELECT *, round(smc_rerun - smc_first, 3) AS revision
    FROM (SELECT company, gas_day, {sql.sums("smc_first", "smc_rerun")}
          FROM (SELECT company, gas_day, smc AS smc_first FROM ({_EARLY_BY_COMPANY})
                UNION ALL BY NAME SELECT company, gas_day, smc AS smc_rerun FROM ({AGGREGATE_BY_COMPANY}))
          GROUP BY ALL)"""

SNAPSHOT_RUN = f"""
    SELECT company, treatment_group, usage_type, gas_day,
           {sql.sums("smc", "smc_no_wkr", "k", "k_no_wkr", "annual_volume")}, month
    FROM ({sql.SNAPSHOT_DAYS}) GROUP BY ALL"""

SEGMENT_EXTRACTS = f"""
    WITH segments AS (SELECT company || '_' || lower(treatment_group) AS segment FROM ({sql.SNAPSHOT_DAYS}))
    SELECT 'all' AS extract_name, count(*) AS available_rows, count(*) AS written_rows FROM segments
    UNION ALL
    SELECT name, count(segment), least(count(segment), 250000)
    FROM unnest(['parent_y', 'parent_gm', 'affiliate_y', 'affiliate_gm', 'wholesale_y', 'wholesale_gm']) AS names(name)
    LEFT JOIN segments ON segment = name GROUP BY name"""

OBSERVATORY_RUN = f"""
    SELECT point_id, station, vat_id, treatment, profile, annual_volume, gas_day, c_wkr, c_const, physical_station,
           zone, observatory, coalesce(measured, 1) AS wkr, c_wkr * wkr + c_const AS k, k * annual_volume / 100 AS smc
    FROM ({sql.SNAPSHOT_POINTS})
    JOIN ({sql.PROFILES}) USING (profile)
    LEFT JOIN ({sql.STATIONS}) USING (station)
    LEFT JOIN ({sql.MEASUREMENTS}) USING (observatory, gas_day)"""

RUN_PREFLIGHT = f"""
    WITH modes(mode, wanted) AS (
        VALUES ('best', '%'), ('cons', 'C/WKR_18'), ('prev', 'I/WKR_11'), ('p1_11', 'P1/WKR_11')),
    counted AS (
        SELECT mode, month,
               (SELECT count(*) FROM ({sql.PROFILES}) WHERE gas_day BETWEEN month_from AND month_to) AS profile_rows,
               (SELECT count(*) FROM ({sql.POINTS})
                WHERE valid_to >= month_from AND valid_from <= month_to) AS primary_rows,
               (SELECT count(*) FROM ({sql.FALLBACK_POINTS})
                WHERE valid_to >= month_from AND valid_from <= month_to) AS fallback_rows,
               (SELECT count(*) FROM ({sql.latest()})
                WHERE gas_day BETWEEN {sql.FINAL_WINDOW[0]} AND {sql.FINAL_WINDOW[1]}
                  AND kind || '/' || slot LIKE wanted) AS series_rows
        FROM modes, ({sql.monthly_periods(sql.FINAL_WINDOW)}))
    SELECT *, CASE WHEN series_rows = 0 AND mode <> 'best' THEN 'no_series'
                   WHEN profile_rows = 0 THEN 'no_profiles'
                   WHEN primary_rows = 0 AND NOT (mode = 'cons' AND fallback_rows > 0) THEN 'no_registry' END AS problem
    FROM counted"""

# Covers only the manifest's metrics; its other columns repeat the run's arguments.
RUN_MANIFEST_FIGURES = f"""
    SELECT coalesce(sum(k.anomalous_volume), 0) AS anomalous_volume,
           coalesce(sum(k.anomalous_volume * anomaly_rows), 0) AS anomalous_volume_row_weighted
    FROM ({anomaly_kpis(_FINAL_POINT_DAYS)}) k"""
