"""Select and combine the company and treatment segments of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gasalloc.functions.volumes import total


def filter_segment(
    df: DataFrame, company: str, treatment_group: str | None = None
) -> DataFrame:
    """Filter to one company class and, if given, one treatment group."""
    company_rows = df.where(col("company") == company)
    return (
        company_rows
        if treatment_group is None
        else company_rows.where(col("treatment_group") == treatment_group)
    )


def union_segments(*dfs: DataFrame | None) -> DataFrame:
    """Union the DataFrames by column name, skipping any that are None."""
    return reduce(
        lambda left, right: left.unionByName(right),
        (df for df in dfs if df is not None),
    )


def union_and_sum_by_key(keys: list[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column by key, using 0 where a key has no values.

    This replaces a chain of outer joins with a single aggregation.
    """
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return combined.groupBy(*keys).agg(
        *(total(name) for name in combined.columns if name not in keys)
    )
