"""Calibrate the same-day forecast against the final weather factor with a linear regression per zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gasalloc.operators.weather import forecast_and_final


def build_training_pairs(feed: DataFrame, first_test_day: date) -> DataFrame:
    """Return zone-days with both forecast and final values, flagged as ``training`` before ``first_test_day``."""
    return (
        forecast_and_final(feed)
        .dropna()
        .withColumn("training", col("gas_day") < first_test_day)
    )


def fit(pairs: DataFrame) -> DataFrame:
    """Fit a least-squares line per zone, or use the identity if it has fewer than two distinct training forecasts."""
    has_variance = "min(x) < max(x)"
    return (
        pairs.withColumn("x", expr("IF(training, forecast_wkr, NULL)"))
        .groupBy("zone")
        .agg(
            expr("count(x) AS train_days"),
            expr(f"IF({has_variance}, regr_slope(final_wkr, x), 1) AS slope"),
            expr(f"IF({has_variance}, regr_intercept(final_wkr, x), 0) AS intercept"),
        )
    )


def evaluate(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """Return each zone's regression coefficients and test RMSE before and after correction."""
    predictions_by_metric = {
        "rmse_raw": "forecast_wkr",
        "rmse_corrected": "intercept + slope * forecast_wkr",
    }
    return (
        pairs.join(model, "zone")
        .groupBy(*model.columns)
        .agg(
            expr("count_if(NOT training) AS test_days"),
            *(
                expr(
                    f"sqrt(avg(IF(training, NULL, pow({prediction} - final_wkr, 2)))) AS {metric}"
                )
                for metric, prediction in predictions_by_metric.items()
            ),
        )
        .select(
            "zone",
            "train_days",
            "test_days",
            "slope",
            "intercept",
            *predictions_by_metric,
        )
    )
