"""Ordered window functions per key that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lead,
    min_by,
    spark_partition_id,
    struct,
)

from gasalloc.execution import prepare_lookup, materialize_to_parquet
from gasalloc.operators.skew import detect_hot_keys, with_salt_bucket_count


def with_lead_and_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    collapse: Callable[[DataFrame], DataFrame],
    peek: Sequence[str],
    counted: str = "true",
) -> DataFrame:
    """Add ``following``, a struct of the ``peek`` columns from the key's next row, and ``position``.

    ``collapse`` must reduce the rows to one per key and ``order_by`` value. ``position`` is the running
    count of rows, including the current one, that meet the condition ``counted``. Keys must not be null.

    A regular key is shuffled once and handled by one window. A hot key is range-partitioned by
    ``order_by``. Each range gets its own window, and one summary row per range carries the
    lead value and the running count across partition boundaries.
    """
    lead_struct = struct(*peek)
    increment = expr(f"IF({counted}, 1L, 0L)")

    def apply_window(subset: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        ordered_window = Window.partitionBy(*partition_by).orderBy(*order_by)
        running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
        return subset.withColumns(
            {
                "following": lead(lead_struct).over(ordered_window),
                "position": F.sum(increment).over(running_window),
            }
        )

    hot_keys = detect_hot_keys(df, keys)
    if hot_keys.count == 0:
        return apply_window(collapse(df.repartition(*keys)), keys)

    with_bucket_counts = with_salt_bucket_count(df, keys, hot_keys)
    regular_result = apply_window(
        collapse(
            with_bucket_counts.where("pieces = 1").drop("pieces").repartition(*keys)
        ),
        keys,
    )
    num_partitions = max(
        hot_keys.rows.agg(F.sum("pieces")).first()[0],
        df.sparkSession.sparkContext.defaultParallelism,
    )
    range_partitioned = collapse(
        with_bucket_counts.where("pieces > 1").drop("pieces")
    ).repartitionByRange(num_partitions, *keys, *order_by)
    # Range bounds come from a sample, so materialize the partition IDs before anything depends on them.
    hot_rows = materialize_to_parquet(
        range_partitioned.withColumn("slice", spark_partition_id()), "slices"
    )

    by_slice = Window.partitionBy(*keys).orderBy("slice")
    boundaries = (
        hot_rows.groupBy(*keys, "slice")
        .agg(
            min_by(lead_struct, struct(*order_by)).alias("head"),
            F.sum(increment).alias("steps"),
        )
        .select(
            *keys,
            "slice",
            lead("head").over(by_slice).alias("next_head"),
            (F.sum("steps").over(by_slice) - col("steps")).alias("earlier_steps"),
        )
    )
    hot_result = (
        apply_window(hot_rows, [*keys, "slice"])
        .join(prepare_lookup(boundaries), [*keys, "slice"])
        .withColumn("following", coalesce("following", "next_head"))
        .withColumn("position", expr("position + earlier_steps"))
    )
    return regular_result.unionByName(hot_result.select(*regular_result.columns))
