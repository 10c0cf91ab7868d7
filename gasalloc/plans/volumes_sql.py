"""DuckDB SQL equivalents of the jobs in ``volumes``."""

from gasalloc.plans import common_sql as sql

POINT_MONTHLY_VOLUMES = f"""
    SELECT point_id, vat_id, month, min(gas_day) AS first_day, max(gas_day) AS last_day,
           count(DISTINCT gas_day)::INT AS days,
           (count(DISTINCT gas_day) FILTER (d.smc IS NULL))::INT AS anomalous_days, {sql.sums("smc")}
    FROM ({sql.POINT_DAYS}) d GROUP BY ALL"""

TOP_POINTS_PER_ZONE = f"""
    SELECT zone, month, (row_number() OVER (zone_month ORDER BY round(smc, 3) DESC, point_id))::INT AS place,
           point_id, smc, smc / nullif(sum(smc) OVER zone_month, 0) AS share
    FROM (SELECT zone, month, point_id, sum(smc) AS smc FROM ({sql.PRICED_DAYS}) WHERE {sql.HAS_ID} GROUP BY ALL)
    WINDOW zone_month AS (PARTITION BY zone, month) QUALIFY place <= 10"""

SELLER_MONTHLY_STATEMENT = f"""
    WITH ranked AS (
        SELECT *, smc / nullif(sum(smc) OVER (PARTITION BY month), 0) AS share,
               (rank() OVER (PARTITION BY month ORDER BY round(smc, 3) DESC))::INT AS seller_rank
        FROM (SELECT vat_id, month, company, count(DISTINCT point_id) AS points, {sql.sums("smc")}
              FROM ({sql.POINT_DAYS}) GROUP BY ALL))
    SELECT this.*, earlier.seller_rank AS previous_rank
    FROM ranked this LEFT JOIN ranked earlier
      ON earlier.vat_id = this.vat_id
     AND earlier.month = strftime(strptime(this.month, '%Y%m') - INTERVAL 1 MONTH, '%Y%m')"""

DISTRIBUTOR_MONTHLY_VOLUMES = f"""
    SELECT CASE WHEN {sql.HAS_ID} AND regexp_full_match(point_id, '[0-9]{{14}}') THEN point_id[:4] END AS distributor,
           vat_id, month, count(DISTINCT point_id) AS points, {sql.sums("smc")}, count(*) - count(d.smc) AS anomaly_rows
    FROM ({sql.POINT_DAYS}) d GROUP BY ALL"""

SELLER_RUNNING_VOLUME = f"""
    WITH daily AS (SELECT vat_id, gas_day, sum(smc) AS volume FROM ({sql.POINT_DAYS}) GROUP BY ALL),
    dense AS (
        SELECT vat_id, gas_day, coalesce(volume, 0) AS smc
        FROM (SELECT vat_id, {sql.unnest_date_range(*sql.WINDOW)} AS gas_day FROM (SELECT DISTINCT vat_id FROM daily))
        LEFT JOIN daily USING (vat_id, gas_day))
    SELECT *, sum(smc) OVER (PARTITION BY vat_id, strftime(gas_day, '%Y%m') ORDER BY gas_day) AS month_to_date,
           CASE WHEN gas_day >= {sql.WINDOW[0]} + 6
                THEN avg(smc) OVER (PARTITION BY vat_id ORDER BY gas_day ROWS 6 PRECEDING) END AS mean_7_days
    FROM dense"""

VOLUME_SUBTOTALS = f"""
    SELECT coalesce(d.month, 'ALL') AS month, coalesce(d.company, 'ALL') AS company,
           coalesce(d.known_group, 'ALL') AS treatment_group, coalesce(d.usage_type, 'ALL') AS usage_type,
           {sql.sums("smc", "smc_no_wkr")}, count(*) AS row_count, count(DISTINCT point_id) AS points
    FROM (SELECT *, coalesce(treatment_group, '?') AS known_group FROM ({sql.PRICED_DAYS})) d
    GROUP BY CUBE (d.month, d.company, d.known_group, d.usage_type) HAVING count(*) > 0"""

STATION_PEAK_DAYS = f"""
    WITH daily AS (SELECT station, company, gas_day, sum(smc) AS smc FROM ({sql.PRICED_DAYS}) GROUP BY ALL),
    peaks AS (
        SELECT station, gas_day AS peak_day, sum(smc) AS station_peak_smc FROM daily GROUP BY station, gas_day
        QUALIFY row_number() OVER (PARTITION BY station ORDER BY round(sum(smc), 3) DESC, gas_day) = 1)
    SELECT station, company, peak_day, station_peak_smc,
           coalesce(sum(smc) FILTER (gas_day = peak_day), 0) AS smc_on_peak_day,
           max(smc) AS own_peak_smc, avg(smc) AS mean_daily_smc
    FROM daily JOIN peaks USING (station) GROUP BY ALL"""

WEATHER_EFFECT_BY_ZONE = f"""
    SELECT zone, usage_type, month, {sql.sums("smc", "smc_no_wkr")},
           round(sum(d.smc) - sum(d.smc_no_wkr), 3) AS weather_effect, sum(c_wkr * annual_volume / 100) AS sensitivity
    FROM ({sql.PRICED_DAYS}) d GROUP BY ALL"""

GAS_YEAR_VOLUMES = f"""
    SELECT vat_id, usage_type,
           coalesce(sum(smc) FILTER (quarter(gas_day) = 4), 0) AS smc_oct_dec,
           coalesce(sum(smc) FILTER (quarter(gas_day) = 1), 0) AS smc_jan_mar,
           coalesce(sum(smc) FILTER (quarter(gas_day) = 2), 0) AS smc_apr_jun,
           coalesce(sum(smc) FILTER (quarter(gas_day) = 3), 0) AS smc_jul_sep,
           coalesce(sum(smc), 0) AS smc_year, count(*) AS row_count
    FROM ({sql.final_point_days(sql.GAS_YEAR)}) GROUP BY ALL"""

_FORECAST_DAYS = sql.point_days(daily=sql.factors(sql.FORECAST_SERIES))
_FINAL_DAYS = sql.point_days(daily=sql.factors(sql.FINAL_SERIES))

FORECAST_FINAL_IMBALANCE = f"""
    SELECT vat_id, month, sum(planned) AS smc_forecast, sum(taken) AS smc_final,
           round(coalesce(sum(taken - planned) FILTER (taken > planned), 0), 3) AS short_smc,
           round(coalesce(sum(planned - taken) FILTER (planned > taken), 0), 3) AS long_smc
    FROM (SELECT vat_id, month, gas_day, {sql.sums("planned", "taken")}
          FROM (SELECT vat_id, month, gas_day, smc AS planned FROM ({_FORECAST_DAYS})
                UNION ALL BY NAME SELECT vat_id, month, gas_day, smc AS taken FROM ({_FINAL_DAYS}))
          GROUP BY ALL)
    GROUP BY ALL"""

_FACTORS_OF_EVERY_SERIES = f"""
    SELECT zone, gas_day, kind, slot, coalesce(l.wkr, 1) AS wkr, l.wkr IS NULL AS defaulted
    FROM (SELECT *, unnest(['WKR_18', 'WKR_11']) AS slot
          FROM (SELECT *, unnest(['C', 'I', 'P', 'P1', 'P2', 'P3', 'P4', 'P5']) AS kind
                FROM ({sql.zone_days(sql.WINDOW)})))
    LEFT JOIN ({sql.latest()}) l USING (zone, gas_day, kind, slot)"""

VOLUMES_BY_SERIES = f"""
    SELECT kind, slot, company, gas_day, sum(d.smc) AS smc, coalesce(sum(d.smc) FILTER (defaulted), 0) AS defaulted_smc
    FROM ({sql.point_days(daily=_FACTORS_OF_EVERY_SERIES)}) d WHERE d.smc IS NOT NULL GROUP BY ALL"""

_PUBLISHED = f"SELECT zone, gas_day, avg(wkr) AS wkr FROM ({sql.latest()}) WHERE {sql.BEST_SERIES} GROUP BY ALL"
_DISTINCT_ZONES = f"SELECT DISTINCT * FROM ({sql.ZONES})"

MEASURED_VS_PUBLISHED_VOLUMES = f"""
    SELECT station, zone, month, count(DISTINCT gas_day) AS days, sum(smc) AS smc_published,
           sum((c_wkr * measured + c_const) * annual_volume / 100) AS smc_measured
    FROM ({sql.point_days(daily=_PUBLISHED, zones=_DISTINCT_ZONES)})
    JOIN (SELECT station, gas_day, avg(measured) AS measured
          FROM (SELECT DISTINCT station, observatory FROM ({sql.STATIONS}) WHERE station = physical_station)
          JOIN ({sql.MEASUREMENTS}) USING (observatory) GROUP BY ALL) USING (station, gas_day)
    WHERE smc IS NOT NULL AND measured IS NOT NULL GROUP BY ALL"""

SNAPSHOT_VS_INTERVAL_VOLUMES = f"""
    SELECT vat_id, month, count(*) FILTER (from_snapshot) AS snapshot_rows,
           count(*) FILTER (NOT from_snapshot) AS interval_rows,
           coalesce(sum(smc) FILTER (from_snapshot), 0) AS snapshot_smc,
           coalesce(sum(smc) FILTER (NOT from_snapshot), 0) AS interval_smc
    FROM (SELECT point_id, vat_id, month, smc, true AS from_snapshot FROM ({sql.SNAPSHOT_DAYS})
          UNION ALL SELECT point_id, vat_id, month, smc, false FROM ({sql.POINT_DAYS}))
    WHERE {sql.HAS_ID}
      AND point_id IN (SELECT point_id FROM ({sql.SNAPSHOT_POINTS}) INTERSECT SELECT point_id FROM ({sql.POINTS}))
    GROUP BY ALL"""
