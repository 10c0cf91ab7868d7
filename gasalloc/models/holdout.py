"""Split registry rows into training, holdout and imputation sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from gasalloc.sources.readers import POINT_ATTRIBUTES


def split_by_role(
    points: DataFrame, labelled: Column, missing: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the training rows and the rows to score, the latter with a ``role`` of 'missing' or 'holdout'.

    Labelled points whose ID ends in 0 are held out. Rows of the same point are mostly
    near-duplicates, so splitting by point prevents label leakage into the training set.
    """
    is_holdout = col("point_id").endswith("0")
    role = when(missing, "missing").when(labelled & is_holdout, "holdout")
    to_score = points.select("point_id", *POINT_ATTRIBUTES, role.alias("role")).where(
        "role IS NOT NULL"
    )
    return points.where(labelled & ~is_holdout), to_score
