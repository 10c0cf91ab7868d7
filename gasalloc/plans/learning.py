"""Jobs that fit a model, save it and score with the saved model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from gasalloc.execution import (
    checkpoint,
    run_concurrently,
    prepare_lookup,
    materialize_to_parquet,
)
from gasalloc.functions.volumes import is_usable_volume
from gasalloc.models import (
    annual_volume,
    demand,
    forecast_correction,
    load_profile,
    missing_factors,
    shapes,
)
from gasalloc.models.holdout import split_by_role
from gasalloc.modes import FINAL_SERIES
from gasalloc.operators.weather import series_values
from gasalloc.periods import Period
from gasalloc.plans.defaults import PROVISIONAL_RUN_DAY, WINDOW, destination
from gasalloc.runs.loading import load_allocation
from gasalloc.sources.inputs import InputSource, Inputs
from gasalloc.sources.sinks import publish_table

_TEST_DAYS = Period(PROVISIONAL_RUN_DAY, WINDOW.end)
_MID_WINTER = date(2024, 2, 1)


def estimate_missing_factors(spark: SparkSession, data: InputSource) -> DataFrame:
    """Impute missing final weather factors from other zones and days, improving on the neutral default."""
    return missing_factors.estimate_missing(
        series_values(Inputs.of(spark, data).feed(), FINAL_SERIES)
    )


def forecast_correction_model(
    spark: SparkSession,
    data: InputSource,
    test_from: date = PROVISIONAL_RUN_DAY,
    output: str | None = None,
) -> DataFrame:
    """Fit a linear correction of the same-day forecast per zone and evaluate it from ``test_from`` onwards."""
    pairs = checkpoint(
        forecast_correction.build_training_pairs(
            Inputs.of(spark, data).feed(), test_from
        )
    )
    model = publish_table(
        forecast_correction.fit(pairs),
        destination(spark, output, "forecast_correction_model"),
    )
    return forecast_correction.evaluate(pairs, model)


def impute_annual_volume(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Impute missing annual volumes, and score holdout rows to measure the error."""
    points = Inputs.of(spark, data).points()
    train_df, scoring_df = split_by_role(
        points, labelled=is_usable_volume(), missing=isnull("annual_volume")
    )
    model = publish_table(
        annual_volume.fit(train_df), destination(spark, output, "annual_volume_model")
    )
    return annual_volume.predict(scoring_df, model)


def infer_missing_profile(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Predict load profiles for rows without a known one, and score holdout rows to measure accuracy."""
    inputs = Inputs.of(spark, data)
    known_profiles = prepare_lookup(
        inputs.profiles().selectExpr("profile", "true AS known").distinct()
    )
    points = inputs.points().join(known_profiles, "profile", "left")
    train_df, scoring_df = split_by_role(
        points, labelled=isnotnull("known"), missing=isnull("known")
    )
    model = publish_table(
        load_profile.fit(train_df), destination(spark, output, "load_profile_model")
    )
    return load_profile.predict(scoring_df, model)


def cluster_portfolio_shapes(
    spark: SparkSession,
    data: InputSource,
    day: date = _MID_WINTER,
    clusters: int = 4,
    output: str | None = None,
) -> DataFrame:
    """Cluster seller-station portfolios by load shape, from flat industrial to heating-driven demand."""
    inputs = Inputs.of(spark, data)
    portfolios = materialize_to_parquet(
        shapes.compute_portfolio_shapes(
            inputs.points(Period(day, day)), inputs.profiles(), day
        ),
        "shapes",
    )
    assignments = shapes.assign_clusters(portfolios, clusters)
    centroids = publish_table(
        shapes.cluster_means(assignments), destination(spark, output, "cluster_means")
    )
    return shapes.compute_centroid_distances(assignments, centroids)


def zone_demand_forecast(
    spark: SparkSession,
    data: InputSource,
    window: Period = _TEST_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Backtest day-ahead volume forecasts per zone against actuals, training on data before the window."""
    inputs = Inputs.of(spark, data)
    feed = inputs.feed()
    forecasts, allocation = run_concurrently(
        spark,
        lambda: checkpoint(demand.get_day_ahead_forecasts(feed)),
        lambda: load_allocation(inputs, window, mode=None),
    )
    model = publish_table(
        demand.fit(feed, forecasts, window.start),
        destination(spark, output, "demand_model"),
    )
    return demand.backtest(allocation, inputs.feed(window), forecasts, model)
