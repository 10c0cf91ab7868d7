"""Extract an exact number of point-days from an allocation without computing the rest."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from gasalloc.execution import checkpoint, replicate_rows
from gasalloc.functions.volumes import total
from gasalloc.operators.allocation import Allocation

_HASH_BUCKET_BITS = 7


def hash_bucket_expr(allocation: Allocation) -> Column:
    """Return a registry row's bucket: its hash, rounded down to a few most significant bits.

    This gives fewer than 4,000 buckets regardless of registry size, each with about 1% as many rows as
    all lower buckets combined. Validity columns are excluded because clipping to the window changes them.
    """
    columns = sorted(set(allocation.points.columns) - {"valid_from", "valid_to"})
    row_hash = f"shiftrightunsigned(xxhash64({', '.join(columns)}), 1)"
    shift_bits = f"greatest(length(bin({row_hash})) - {_HASH_BUCKET_BITS}, 0)"
    return expr(f"shiftleft(shiftright({row_hash}, {shift_bits}), {shift_bits})")


def count_rows_per_hash_bucket(
    allocation: Allocation, *group_columns: str
) -> DataFrame:
    """Sum ``row_count`` by the given registry columns and hash bucket (``lot``), using monthly rather than daily rows."""
    return (
        allocation.months()
        .groupBy(*group_columns, hash_bucket_expr(allocation).alias("lot"))
        .agg(total("row_count"))
    )


def cap_rows(
    allocation: Allocation, bucket_counts: dict[int, int], max_rows: int
) -> DataFrame:
    """Return exactly ``max_rows`` point-days, or all of them if there are fewer.

    ``bucket_counts`` holds the counts from :func:`count_rows_per_hash_bucket`. Whole buckets are selected
    in ascending order, so the selection depends only on row content. Only the bucket that crosses the
    limit is truncated, after its duplicate rows have been aggregated into counts.
    """
    if sum(bucket_counts.values()) <= max_rows:
        return allocation.days()
    sorted_buckets = sorted(bucket_counts)
    cutoff_bucket, cumulative_rows = next(
        pair
        for pair in zip(
            sorted_buckets, accumulate(map(bucket_counts.get, sorted_buckets))
        )
        if pair[1] > max_rows
    )
    rows_needed = max_rows - (cumulative_rows - bucket_counts[cutoff_bucket])

    days = allocation.where(
        hash_bucket_expr(allocation) == cutoff_bucket
    ).counted_days()
    columns = [name for name in days.columns if name != "factor_rows"]
    preceding_rows = F.sum("factor_rows").over(
        Window.partitionBy(hash_bucket_expr(allocation)).orderBy(*columns)
    ) - col("factor_rows")
    row_counts = days.groupBy(*columns).agg(total("factor_rows"))
    capped_counts = row_counts.withColumn(
        "copies", least("factor_rows", rows_needed - preceding_rows)
    )
    partial_bucket = replicate_rows(
        checkpoint(capped_counts.where("copies > 0").drop("factor_rows")), "copies"
    )
    return (
        allocation.where(hash_bucket_expr(allocation) < cutoff_bucket)
        .days()
        .unionByName(partial_bucket)
    )
