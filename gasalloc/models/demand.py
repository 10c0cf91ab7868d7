"""Predict a zone's day-ahead volume with a weighted ensemble of the forecasts available at that time.

The model stores a mean forecast bias and an inverse-variance weight per zone and series.
The neutral factor is included as an extra series that is always available;
after bias correction, it estimates the zone's mean factor.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from gasalloc.functions.days import day_label
from gasalloc.functions.volumes import NEUTRAL_FACTOR, is_finite
from gasalloc.modes import FINAL_SERIES
from gasalloc.operators.allocation import Allocation, volume_for_factor
from gasalloc.operators.weather import ZONE_DAY_KEY, filter_issued_before, series_values

_NEUTRAL_FORECAST_SQL = f"array(struct(0 AS priority, {NEUTRAL_FACTOR}D AS forecast))"
# Pseudo-count, in days, for shrinking each zone's error statistics towards the series' mean across zones.
_POOLED_DAYS = 10
_MIN_VARIANCE = 1e-8


def get_day_ahead_forecasts(feed: DataFrame) -> DataFrame:
    """Collect the ``forecasts`` of all series per zone and day, using only values issued before that day."""
    available = series_values(feed.where(col("issued_at") < day_label())).where(
        is_finite("wkr")
    )
    return available.groupBy(*ZONE_DAY_KEY).agg(
        expr("collect_list(struct(priority, wkr AS forecast)) AS forecasts")
    )


def _explode_forecasts(days: DataFrame, forecasts: DataFrame) -> DataFrame:
    joined = days.join(forecasts, ZONE_DAY_KEY, "left")
    return joined.selectExpr(
        *days.columns,
        f"inline(coalesce(concat(forecasts, {_NEUTRAL_FORECAST_SQL}), {_NEUTRAL_FORECAST_SQL}))",
    )


def fit(feed: DataFrame, forecasts: DataFrame, first_test_day: date) -> DataFrame:
    """Fit ``bias`` and ``weight`` on data published before ``first_test_day``."""
    actuals = series_values(
        filter_issued_before(feed, f"{first_test_day:%Y%m%d}"), FINAL_SERIES
    )
    actuals = actuals.where(
        is_finite("wkr") & (col("gas_day") < first_test_day)
    ).select(*ZONE_DAY_KEY, "wkr")
    error_sums = (
        _explode_forecasts(actuals, forecasts)
        .groupBy("zone", "priority")
        .agg(
            expr("count(*) AS days"),
            expr("sum(forecast - wkr) AS errors"),
            expr("sum(pow(forecast - wkr, 2)) AS squares"),
        )
    )
    series_window = Window.partitionBy("priority")
    bias, mse = (
        (
            col(name)
            + _POOLED_DAYS
            * F.sum(name).over(series_window)
            / F.sum("days").over(series_window)
        )
        / (col("days") + _POOLED_DAYS)
        for name in ("errors", "squares")
    )
    variance = greatest(mse - bias * bias, lit(_MIN_VARIANCE))
    return error_sums.select(
        "zone", "priority", bias.alias("bias"), (1 / variance).alias("weight")
    )


def backtest(
    allocation: Allocation, feed: DataFrame, forecasts: DataFrame, model: DataFrame
) -> DataFrame:
    """Return the actual, neutral and predicted volumes for each zone and day with a final factor."""
    actuals = series_values(feed, FINAL_SERIES).select(*ZONE_DAY_KEY, "wkr")
    predicted_wkr = expr(
        f"coalesce(sum((forecast - bias) * weight) / sum(weight), {NEUTRAL_FACTOR}) AS predicted_wkr"
    )
    factors = _explode_forecasts(actuals, forecasts).join(
        model, ["zone", "priority"], "left"
    )
    scenario_factors = {
        "actual_smc": "wkr",
        "neutral_smc": NEUTRAL_FACTOR,
        "predicted_smc": "predicted_wkr",
    }
    return (
        allocation.loads()
        .where("weather_load IS NOT NULL")
        .join(
            factors.groupBy(*ZONE_DAY_KEY).agg(
                predicted_wkr, F.max("wkr").alias("wkr")
            ),
            ZONE_DAY_KEY,
        )
        .groupBy(*ZONE_DAY_KEY)
        .agg(
            *(
                F.sum(volume_for_factor(wkr)).alias(name)
                for name, wkr in scenario_factors.items()
            )
        )
    )
