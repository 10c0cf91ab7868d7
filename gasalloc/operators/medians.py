"""Exact medians of groups that are too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, zeroifnull

from gasalloc.execution import pin

MAX_SORTABLE_VALUES = 100_000
_BUCKETS = 4096


def exact_medians(
    df: DataFrame, key: str, sortable: int = MAX_SORTABLE_VALUES
) -> DataFrame:
    """Compute the exact ``median`` of ``value`` per key, weighted by ``weight``. Values must be finite.

    Finds the two middle positions by iterative histogram search: each pass counts the rows in
    equal-width buckets and keeps the bucket containing the position. Once at most ``sortable`` rows
    remain, each value gets its own bucket. A pass narrows the range by a factor of about 4,000, and
    only bucket counts are shuffled. ``df`` is scanned once per pass, so it should be materialized.
    The result also includes each key's ``total_weight``.
    """
    range_stats = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        expr("count(*) AS candidates"),
    )
    search_ranges = pin(
        df.groupBy(key)
        .agg(F.sum("weight").alias("total_weight"), *range_stats)
        .selectExpr(
            "*",
            "posexplode(array((total_weight + 1) DIV 2, total_weight DIV 2 + 1)) AS (side, position)",
        )
    )
    bucket = expr(
        f"IF(candidates <= {sortable} OR low = high, value, floor((value - low) / (high - low) * {_BUCKETS})) AS bucket"
    )
    preceding_window = (
        Window.partitionBy(key, "side")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_weight = zeroifnull(F.sum("bucket_weight").over(preceding_window))
    while not search_ranges.rows.where("low < high").isEmpty():
        search_ranges = pin(
            df.join(search_ranges.for_join(), key)
            .where("value BETWEEN low AND high")
            .groupBy(key, "total_weight", "side", "position", bucket)
            .agg(F.sum("weight").alias("bucket_weight"), *range_stats)
            .withColumn("position", col("position") - preceding_weight)
            .where("position BETWEEN 1 AND bucket_weight")
            .drop("bucket", "bucket_weight")
        )
    return search_ranges.rows.groupBy(key, "total_weight").agg(
        avg("low").alias("median")
    )
