"""Join documents to labels and draw size-limited samples for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, octet_length, pmod, xxhash64

from gasalloc.execution import pin
from gasalloc.llm.documents import clean_text
from gasalloc.operators.skew import skew_join

SAMPLE_BYTES = 32 * 1024 * 1024
MAX_CLASSES = 1000

_SAMPLING_BUCKETS = 2**40


def attach_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ID, text and ``label`` of labelled documents. Null or conflicting labels are treated as missing."""
    label_ranges = labels.groupBy(id_column).agg(
        F.min(label_column).alias("label"), F.max(label_column).alias("highest")
    )
    consistent_labels = pin(label_ranges.where("label = highest").drop("highest"))
    return skew_join(
        docs.select(id_column, text_column), consistent_labels, [id_column]
    )


@dataclass(frozen=True)
class LabelledSample:
    """Sampled texts, their indices into ``classes``, and the per-class example counts before sampling."""

    texts: pa.Array
    targets: np.ndarray
    classes: list
    population: np.ndarray


def draw_balanced_sample(
    examples: DataFrame,
    label_column: str,
    text_column: str,
    sample_size: int,
    max_bytes: int = SAMPLE_BYTES,
) -> LabelledSample:
    """Sample up to ``sample_size`` distinct texts within ``max_bytes``, balancing classes as far as possible.

    Rows are sampled by content hash during the scan, so the result is independent of IDs, row order and
    partitioning. Texts are never truncated; those of ``max_bytes // 16`` bytes or more are skipped.
    """
    labelled_df = examples.select(
        col(label_column).alias("label"), clean_text(text_column).alias("text")
    ).dropna()
    class_counts = dict(
        sorted(labelled_df.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_column} has more than {MAX_CLASSES} different values")
    if not class_counts:
        return LabelledSample(
            pa.array([], pa.string()), np.zeros(0, np.int64), [], np.zeros(0, np.int64)
        )

    target = (array_position(lit(list(class_counts)), col("label")) - 1).cast("int")
    # Approximate the text's rank within its class from its hash.
    rank = (
        pmod(xxhash64("text"), _SAMPLING_BUCKETS)
        / _SAMPLING_BUCKETS
        * lit(list(class_counts.values()))[target]
    )
    candidates_df = labelled_df.select(
        rank.alias("rank"), target.alias("target"), "text"
    )
    candidates_df = candidates_df.where(
        f"rank < {_compute_class_quota(list(class_counts.values()), sample_size)} AND octet_length(text) < {max_bytes // 16}"
    )
    sample_df = (
        candidates_df.distinct().orderBy(*candidates_df.columns).limit(sample_size)
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy(col("rank") < 0).orderBy("rank", "target")
    )
    table = (
        sample_df.withColumn("bytes", cumulative_bytes)
        .where(col("bytes") <= max_bytes)
        .toArrow()
        .sort_by("bytes")
    )
    population = np.array(list(class_counts.values()))
    return LabelledSample(
        table["text"].combine_chunks(),
        table["target"].to_numpy(),
        list(class_counts),
        population,
    )


def _compute_class_quota(class_counts: list[int], sample_size: int) -> float:
    """Return the per-class cap that yields ``sample_size`` examples in total, or all examples if there are fewer."""
    for n_allocated, count in enumerate(sorted(class_counts)):
        if count > (quota := sample_size / (len(class_counts) - n_allocated)):
            return quota
        sample_size -= count
    return max(class_counts)
