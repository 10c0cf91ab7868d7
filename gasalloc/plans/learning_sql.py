"""DuckDB reference query for the only job in ``learning`` with a closed-form solution."""

from gasalloc.plans import common_sql as sql

FORECAST_CORRECTION_MODEL = f"""
    WITH pairs AS (SELECT *, gas_day >= DATE '2024-02-15' AS testing FROM ({sql.FORECAST_FINAL_PAIRS})),
    fitted AS (
        SELECT zone, regr_slope(final_wkr, forecast_wkr) AS b, regr_intercept(final_wkr, forecast_wkr) AS a
        FROM pairs WHERE NOT testing GROUP BY zone HAVING count(DISTINCT forecast_wkr) > 1)
    SELECT zone, count(*) FILTER (NOT testing) AS train_days, count(*) FILTER (testing) AS test_days, slope, intercept,
           sqrt(avg((forecast_wkr - final_wkr) ** 2) FILTER (testing)) AS rmse_raw,
           sqrt(avg((intercept + slope * forecast_wkr - final_wkr) ** 2) FILTER (testing)) AS rmse_corrected
    FROM (SELECT *, coalesce(b, 1) AS slope, coalesce(a, 0) AS intercept FROM pairs LEFT JOIN fitted USING (zone))
    GROUP BY ALL"""
