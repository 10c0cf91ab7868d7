"""Jobs that compute approximate results from sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasalloc.operators import sampling
from gasalloc.periods import Period
from gasalloc.plans.defaults import WINDOW, destination
from gasalloc.reports import sketches
from gasalloc.runs.loading import load_allocation, load_company_allocation
from gasalloc.sources.inputs import InputSource, Inputs
from gasalloc.sources.sinks import publish_table


def approx_points_by_seller(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Estimate the distinct count of allocated points per seller, by month and overall, from stored sketches."""
    inputs = Inputs.of(spark, data)
    monthly_sketches = sketches.point_sketches(
        inputs.points(window), inputs.profiles(window), window
    )
    return sketches.estimate_distinct_points(
        publish_table(monthly_sketches, destination(spark, output, "point_sketches"))
    )


def approx_daily_volume_quantiles(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Estimate quantiles of daily volume per point, by load profile and month."""
    return sketches.estimate_daily_volume_quantiles(
        load_allocation(Inputs.of(spark, data), window)
    )


def sampled_volume_estimate(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    share: float = 0.1,
    smallest_budget: int = 10_000,
) -> DataFrame:
    """Estimate each company's monthly volume from a sample of the registry.

    The sample is capped at ``share`` of the registry's rows or ``smallest_budget`` rows, whichever is larger.
    """
    inputs = Inputs.of(spark, data)
    allocation = load_company_allocation(inputs, window)
    return sampling.estimate_company_volumes(
        allocation, max(int(inputs.raw_points().count() * share), smallest_budget)
    )


def audit_sample(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    points_per_segment: int = 25,
) -> DataFrame:
    """Return a deterministic sample of points, stratified by output segment, for manually auditing a run."""
    return sampling.audit_sample(
        load_company_allocation(Inputs.of(spark, data), window), points_per_segment
    )
