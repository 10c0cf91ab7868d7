"""Join and expand large tables with skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from gasalloc.execution import (
    CheckpointedTable,
    pin,
    spread,
    repartition_by_keys,
    materialize_to_parquet,
)

HOT_KEY_SETTING = "spark.gasalloc.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# The sample is sized so that a key at the threshold appears about this many times.
_SAMPLE_HITS_AT_THRESHOLD = 1000
_MAX_SALT_BUCKETS = 10_000
_MAX_COLLECTED_VALUES = 1_000_000


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows_per_key: int | None = None
) -> CheckpointedTable:
    """Return the ``key_hash`` and salt bucket count (``pieces``) of each key with too many rows for one task.

    Hot keys are detected from a sample. They only affect partitioning, never the result.
    A caller whose rows are unusually expensive can lower the threshold to ``max_rows_per_key``.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    threshold = min(threshold, max_rows_per_key or threshold)
    expected_hits = min(_SAMPLE_HITS_AT_THRESHOLD, threshold)
    sampled = df.sample(expected_hits / threshold, seed=0).groupBy(
        xxhash64(*keys).alias("key_hash")
    )
    return pin(
        sampled.agg(
            expr(
                f"least(ceil(count(*) / {expected_hits}), {_MAX_SALT_BUCKETS}) AS pieces"
            )
        ).where("pieces > 1")
    )


def with_salt_bucket_count(
    df: DataFrame, keys: Sequence[str], hot_keys: CheckpointedTable
) -> DataFrame:
    """Add ``pieces``, the number of salt buckets for each row's key; it is 1 for a key that is not hot."""
    joined = df.withColumn("key_hash", xxhash64(*keys)).join(
        hot_keys.for_join(), "key_hash", "left"
    )
    return joined.selectExpr(*df.columns, "coalesce(pieces, 1) AS pieces")


def skew_join(
    df: DataFrame, lookup: CheckpointedTable, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join against a lookup with few rows per key and matching key types.

    A small lookup is broadcast. Otherwise both sides are shuffled, and only the hot keys are
    salted. The salt is derived from the partition ID, so it also distributes identical rows.
    """
    if lookup.is_small or (hot_keys := detect_hot_keys(df, keys)).count == 0:
        return df.join(lookup.for_join(), list(keys), how)
    salted = with_salt_bucket_count(df, keys, hot_keys).withColumn(
        "salt", expr("spark_partition_id() % pieces")
    )
    replicated = with_salt_bucket_count(lookup.rows, keys, hot_keys).withColumn(
        "salt", expr("explode(sequence(0, pieces - 1))")
    )
    return (
        salted.drop("pieces")
        .join(replicated.drop("pieces"), [*keys, "salt"], how)
        .drop("salt")
    )


def expand_by_key(
    df: DataFrame,
    key: str,
    max_fanout: int,
    expand: Callable[[DataFrame], DataFrame],
    gather: Callable[[DataFrame], DataFrame] | None = None,
    row_yield: Column | None = None,
) -> DataFrame:
    """Apply ``expand``, which explodes each row into up to ``max_fanout`` rows and aggregates them within their ``key``.

    Regular keys are repartitioned by key first, so that their expanded rows are never shuffled.
    Hot keys are spread across tasks instead; there are so few that partial aggregation leaves little to shuffle.

    ``gather`` is a faster equivalent that holds all of a key's expanded rows in memory. If given, it handles
    the regular keys, and any key too large for it counts as hot. For ``row_yield`` see :func:`repartition_by_keys`.
    """
    df = materialize_to_parquet(df, "keyed")
    hot_keys = detect_hot_keys(
        df, [key], _MAX_COLLECTED_VALUES // max_fanout + 1 if gather else None
    )
    gather = gather or expand
    if hot_keys.count == 0:
        return gather(repartition_by_keys(df, [key], max_fanout, row_yield))
    with_bucket_counts = with_salt_bucket_count(df, [key], hot_keys)
    regular_result = gather(
        repartition_by_keys(
            with_bucket_counts.where("pieces = 1").drop("pieces"),
            [key],
            max_fanout,
            row_yield,
        )
    )
    return regular_result.unionByName(
        expand(
            spread(with_bucket_counts.where("pieces > 1").drop("pieces"), max_fanout)
        )
    )
