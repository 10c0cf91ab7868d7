"""DuckDB reference queries for the jobs in ``corrections``."""

from gasalloc.plans import common_sql as sql


def _corrected(latest_updates: str) -> str:
    return f"""
        SELECT {sql.REGISTRY_COLUMNS} FROM ({sql.POINTS}) ANTI JOIN ({latest_updates}) USING (point_id, valid_from)
        UNION ALL SELECT {sql.REGISTRY_COLUMNS} FROM ({latest_updates}) WHERE azione = 'U'"""


REGISTRY_UPSERT = _corrected(sql.latest_messages())
REGISTRY_AS_OF = _corrected(sql.latest_messages("received_at < DATE '2024-02-15'"))

REGISTRY_UPDATE_HISTORY = f"""
    SELECT update_id, {sql.REGISTRY_COLUMNS}, (count(*) FILTER (azione = 'U') OVER by_change)::INT AS version,
           changed_at AS known_from, lead(changed_at) OVER by_change AS known_to,
           lead(azione) OVER by_change AS ended_by
    FROM ({sql.MESSAGES}) WHERE accepted
    WINDOW by_change AS (PARTITION BY point_id, valid_from ORDER BY changed_at, update_id) QUALIFY azione = 'U'"""

_CORRECTED_DAYS = sql.point_days(sql.classify_points(REGISTRY_UPSERT))
_EARLY_DAYS = sql.point_days(daily=sql.factors(feed=sql.EARLY_FEED))

REALLOCATION_AFTER_UPDATES = f"""
    SELECT *, round(smc_after - smc_before, 3) AS adjustment
    FROM (SELECT vat_id, month, {sql.sums("smc_before", "smc_after")}
          FROM (SELECT vat_id, month, smc AS smc_before FROM ({sql.POINT_DAYS})
                UNION ALL BY NAME SELECT vat_id, month, smc AS smc_after FROM ({_CORRECTED_DAYS}))
          GROUP BY ALL)"""

EXPLAIN_VOLUME_CHANGE = f"""
    SELECT company, month, smc_early, smc_current, round(smc_revised - smc_early, 3) AS weather_part,
           round(smc_current - smc_revised, 3) AS registry_part
    FROM (SELECT company, month, {sql.sums("smc_early", "smc_revised", "smc_current")}
          FROM (SELECT company, month, smc AS smc_early FROM ({_EARLY_DAYS})
                UNION ALL BY NAME SELECT company, month, smc AS smc_revised FROM ({sql.POINT_DAYS})
                UNION ALL BY NAME SELECT company, month, smc AS smc_current FROM ({_CORRECTED_DAYS}))
          GROUP BY ALL)"""
