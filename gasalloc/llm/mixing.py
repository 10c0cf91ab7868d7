"""Mix sources to target weights by systematic sampling.

Within a source, the cumulative sum of expected copy counts assigns each document an interval. All intervals
are shifted by one random offset, and a document is emitted once for every integer in its interval.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gasalloc.execution import prepare_lookup, pin, materialize_to_parquet
from gasalloc.llm.documents import replicate_documents, row_key, clean_text
from gasalloc.llm.words import WORD_PATTERN
from gasalloc.operators.skew import skew_join

# Use decimals for expected copy counts so that their sums are exact and independent of partitioning.
_DECIMAL_SCALE = 15
_COPIES_TYPE = f"decimal(22, {_DECIMAL_SCALE})"
_POSITION_TYPE = f"decimal(36, {_DECIMAL_SCALE})"


@dataclass(frozen=True)
class Mixture:
    """Settings that determine how many words to sample from each source.

    ``weights`` maps sources to weights, defaulting to 0; a sequence is assigned round-robin to the sources
    in code point order, nulls last. A budget of ``share`` times the corpus word count is split by weight.
    Each source is capped at ``max_repeats`` times its own word count; the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_repeats < 1:
            raise ValueError(
                "a mixture needs weights and a share that are not negative, and at least one repeat"
            )


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, ``size``, ``source_size``, ``target``, ``taken`` (all in words), ``copies`` and source.

    Each document's expected copy count is rounded down or up. Because documents are sorted by size, a source
    deviates from its target by less than its largest document. Sampling is deterministic for a given seed.

    Null is treated as a separate source. Null or empty texts have no words and get no copies; long texts are
    counted in full. Rows with null or duplicate ids are treated like any other, and ties on size are
    broken by a hash. Other columns are ignored, and empty input produces empty output.
    """
    copy_counts = _sample_copy_counts(
        docs, mixture, id_column, text_column, source_column
    )
    return copy_counts.select(
        col("key.id").alias(id_column),
        "size",
        "source_size",
        "target",
        expr("size * copies AS taken"),
        "copies",
        col("source.name").alias(source_column),
    )


def mix_corpus(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the mixed corpus, replicating each document with all its columns according to :func:`plan_mix`."""
    copy_counts = _sample_copy_counts(
        docs, mixture, id_column, text_column, source_column
    )
    copies_by_key = copy_counts.groupBy("key").agg(
        expr("count(*) AS rows"), expr("sum(copies) AS copies")
    )
    return replicate_documents(
        docs,
        row_key(id_column, clean_text(text_column), _source_key(source_column)),
        copies_by_key,
    )


def _source_key(column: str) -> Column:
    """Build a non-null source key that sorts null sources last."""
    return struct(
        isnull(column).alias("unnamed"), col(column).cast("string").alias("name")
    )


def _sample_copy_counts(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    text = clean_text(text_column)
    source = _source_key(source_column)
    word_count = regexp_count(text, lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize_to_parquet(
        docs.select(
            row_key(id_column, text, source).alias("key"),
            source.alias("source"),
            word_count.alias("size"),
        ),
        "sizes",
    )
    sources = _assign_source_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), mixture
    )
    rate_sql = f"least(target / source_size, {mixture.max_repeats})"
    expected_copies = skew_join(
        doc_sizes, pin(_compute_source_targets(pin(sources).rows, mixture)), ["source"]
    ).selectExpr(
        "*",
        f"cast(if(size > 0, {rate_sql}, 0) AS {_COPIES_TYPE}) AS expected",
        f"xxhash64(key, {mixture.seed}L) AS lot",
    )
    prefix_sums = _add_exclusive_prefix_sum(
        expected_copies, ["source"], ["size", "lot", "key"], "expected"
    )
    source_hash = pmod(xxhash64("source", lit(mixture.seed)), 10**_DECIMAL_SCALE)
    start = col("before") + (
        source_hash.cast(f"decimal({_DECIMAL_SCALE}, 0)")
        * expr(f"1E-{_DECIMAL_SCALE}BD")
    ).cast(_COPIES_TYPE)
    return prefix_sums.withColumn(
        "copies", (floor(start + col("expected")) - floor(start)).cast("long")
    )


def _assign_source_weights(sources: DataFrame, mixture: Mixture) -> DataFrame:
    if isinstance(mixture.weights, Mapping):
        weight_rows = [
            (name, float(weight)) for name, weight in mixture.weights.items()
        ]
        weights = sources.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        weight_lookup = prepare_lookup(
            weights.select(_source_key("name").alias("source"), "weight")
        )
        return sources.join(weight_lookup, "source", "left").fillna({"weight": 0.0})
    ranked = _add_exclusive_prefix_sum(
        sources.withColumn("one", lit(1)), [], ["source"], "one"
    )
    weight_index = (col("before") % len(mixture.weights)).cast("int")
    return ranked.select(
        "source",
        "source_size",
        lit([float(w) for w in mixture.weights])[weight_index].alias("weight"),
    )


def _compute_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute target word counts, iteratively redistributing the excess from capped sources to uncapped ones."""
    size = col("source_size")
    weight = col("weight")
    cap = size * mixture.max_repeats
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        [(total_words, n_capped, capped_words, uncapped_weight)] = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).collect()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = (
            mixture.share * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped


def _add_exclusive_prefix_sum(
    df: DataFrame, group_columns: list[str], order_columns: list[str], value_column: str
) -> DataFrame:
    """Add ``before``, the sum of ``value_column`` over the preceding rows in the same group.

    Rows are evenly range-partitioned regardless of group size. Each partition is summed independently and offset
    by the totals of preceding partitions. Partitions are materialized so that retries see the same boundaries.
    """
    partitioned = materialize_to_parquet(
        df.repartitionByRange(*group_columns, *order_columns).withColumn(
            "part", spark_partition_id()
        ),
        "ranges",
    )
    totals = partitioned.groupBy(*group_columns, "part").agg(
        F.sum(value_column).alias("total")
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    offset_window = preceding_rows.partitionBy(
        *group_columns or [col("part") < 0]
    ).orderBy("part")
    local_window = preceding_rows.partitionBy(*group_columns, "part").orderBy(
        *order_columns
    )
    offsets = totals.select(
        *group_columns,
        "part",
        zeroifnull(F.sum("total").over(offset_window))
        .cast(_POSITION_TYPE)
        .alias("shift"),
    )
    local_sums = partitioned.withColumn(
        "before",
        zeroifnull(F.sum(value_column).over(local_window)).cast(_POSITION_TYPE),
    )
    with_offsets = local_sums.join(prepare_lookup(offsets), [*group_columns, "part"])
    return with_offsets.withColumn(
        "before", expr(f"cast(shift + before AS {_POSITION_TYPE})")
    ).drop("part", "shift")
