"""Cluster sellers' portfolios by the monthly distribution of their annual demand."""

from __future__ import annotations

import warnings
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, isnotnull, lit

from gasalloc.execution import prepare_lookup
from gasalloc.functions.volumes import is_usable_volume
from gasalloc.operators.intervals import active_in_period
from gasalloc.periods import Period

_MONTHS = range(12)
_SEED = 1


def _monthly(template: str) -> str:
    """Build a SQL array expression by substituting each month index for ``{m}`` in ``template``."""
    return f"array({', '.join(template.format(m=month) for month in _MONTHS)})"


def compute_portfolio_shapes(
    points: DataFrame, profiles: DataFrame, day: date
) -> DataFrame:
    """Compute the yearly volume and its monthly shares per seller and station, for points active on ``day``."""
    percent_sql = _monthly(
        "coalesce(sum(IF(month(gas_day) - 1 = {m}, c_wkr + c_const, NULL)), 0)"
    )
    monthly_percent = profiles.groupBy("profile").agg(expr(f"{percent_sql} AS percent"))
    return (
        active_in_period(points, Period(day, day))
        .where(isnotnull("station") & is_usable_volume())
        .join(prepare_lookup(monthly_percent), "profile")
        .groupBy("vat_id", "station")
        .agg(expr(f"{_monthly('sum(percent[{m}] * annual_volume / 100)')} AS volumes"))
        .withColumn(
            "yearly_smc", expr(" + ".join(f"volumes[{month}]" for month in _MONTHS))
        )
        .where(is_usable_volume("yearly_smc"))
        .selectExpr(
            "vat_id",
            "station",
            "yearly_smc",
            f"{_monthly('volumes[{m}] / yearly_smc')} AS shape",
        )
    )


def assign_clusters(
    shapes: DataFrame, n_clusters: int, most_iterations: int = 100
) -> DataFrame:
    """Add a 1-based k-means ``cluster_id``. ``shapes`` is read repeatedly, so it should be materialized."""
    # MLlib fails if it is asked for more clusters than there are distinct shapes.
    n_clusters = (
        shapes.selectExpr(_monthly("rint(shape[{m}] * 1e9)"))
        .distinct()
        .limit(n_clusters)
        .count()
    )
    if n_clusters < 2:
        return shapes.withColumn("cluster_id", lit(1))
    vectors = shapes.withColumn("features", array_to_vector("shape"))
    # One initialization step per cluster finds enough distinct centroids even among nearly equal shapes.
    model = KMeans(
        k=n_clusters, initSteps=n_clusters, maxIter=most_iterations, seed=_SEED
    ).fit(vectors)
    if model.summary.numIter >= most_iterations:
        warnings.warn(
            f"k-means may not have converged in its {most_iterations} iterations",
            stacklevel=2,
        )
    non_empty_clusters = [
        index for index, size in enumerate(model.summary.clusterSizes) if size
    ]
    cluster_id = array_position(lit(non_empty_clusters), col("prediction")).cast("int")
    return model.transform(vectors).select(
        *shapes.columns, cluster_id.alias("cluster_id")
    )


def cluster_means(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's size and centroid (mean shape)."""
    return assignments.groupBy("cluster_id").agg(
        expr("count(*) AS portfolios"),
        expr(f"{_monthly('avg(shape[{m}])')} AS mean_shape"),
    )


def compute_centroid_distances(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute the Euclidean distance from each portfolio's shape to its cluster centroid."""
    squared_distance = " + ".join(
        f"pow(shape[{month}] - mean_shape[{month}], 2)" for month in _MONTHS
    )
    return assignments.join(prepare_lookup(centroids), "cluster_id").selectExpr(
        "vat_id",
        "station",
        "yearly_smc",
        "cluster_id",
        f"sqrt({squared_distance}) AS distance",
    )
