"""DuckDB reference queries for the jobs in ``estimates``, with exact values for the approximate jobs."""

from gasalloc.plans import common_sql as sql

AUDIT_SAMPLE = f"""
    SELECT *, count(*) OVER stratum / least(count(*) OVER stratum, 25) AS weight
    FROM (SELECT company, bucket, point_id, {sql.sums("smc")} FROM ({sql.POINT_DAYS}) WHERE {sql.HAS_ID} GROUP BY ALL)
    WINDOW stratum AS (PARTITION BY company, bucket)
    QUALIFY row_number() OVER (stratum ORDER BY sha256(point_id)) <= 25"""

EXACT_POINTS_BY_SELLER = f"""
    SELECT vat_id, coalesce(d.month, 'ALL') AS month, count(DISTINCT point_id) AS exact_points
    FROM ({sql.POINT_DAYS}) d GROUP BY vat_id, ROLLUP (d.month)"""

SORTED_DAILY_VOLUMES = f"SELECT profile, month, list_sort(list(smc)) AS volumes FROM ({sql.PRICED_DAYS}) GROUP BY ALL"

EXACT_COMPANY_VOLUMES = f"""
    SELECT company, month, sum(smc) AS exact_smc, sum(abs(smc)) AS absolute_smc FROM ({sql.PRICED_DAYS}) GROUP BY ALL"""
