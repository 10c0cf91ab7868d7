"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, md5, regexp_replace, sha2

from gasalloc.execution import measure, pin, releasing_shuffles, materialize_to_parquet
from gasalloc.llm.documents import deduplicate_by_key, row_key, clean_text
from gasalloc.operators.skew import skew_join

# Matches any whitespace run except a single space, which needs no replacement and is by far the most common.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def collapse_spaces(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = collapse_spaces,
    content_hash: Callable[[Column], Column] = md5,
) -> DataFrame:
    """Group exact duplicates and return each row's ID, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Among rows with byte-identical normalised text, the one with the smallest ID is kept.
    The hash only selects candidates for comparison, so a collision never merges different texts.

    Null and empty texts form one group, and texts are compared in full regardless of length. Null IDs sort
    last. Rows that tie on the smallest ID are all marked as kept and all count towards ``group_size``.
    Other columns are ignored, and empty input produces empty output.
    """
    grouped_df = _group_duplicates(
        docs, id_column, text_column, normalise, content_hash
    )
    return grouped_df.select(
        col("key.id").alias(id_column),
        col("keeper.id").alias("keep_id"),
        "group_size",
        expr("key.id <=> keeper.id AS kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = collapse_spaces,
) -> DataFrame:
    """Keep exactly one row, with all columns, per :func:`find_exact_duplicates` group, even if IDs tie."""
    grouped_df = _group_duplicates(docs, id_column, text_column, normalise, md5)
    return deduplicate_by_key(
        docs,
        row_key(id_column, clean_text(text_column)),
        grouped_df.selectExpr("key", "key = keeper AS kept"),
    )


def _group_duplicates(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    normalise: Callable[[Column], Column],
    content_hash: Callable[[Column], Column],
) -> DataFrame:
    """Return each row's ``key`` with its group's canonical key (``keeper``), ``group_size`` and ``text_sha256``."""
    text = clean_text(text_column)
    normalised_df = docs.select(
        row_key(id_column, text).alias("key"), normalise(text).alias("text")
    )
    hashed_df = normalised_df.withColumns(
        {"hash": content_hash(col("text")), "text_sha256": sha2("text", 256)}
    )
    with releasing_shuffles(docs.sparkSession):
        fingerprints = materialize_to_parquet(hashed_df.drop("text"), "hashes")
        duplicate_hashes = pin(
            fingerprints.groupBy("hash").count().where("count > 1").select("hash")
        )
        # Only compare texts that share a hash. With partial aggregation, each task shuffles each distinct text once.
        text_groups = materialize_to_parquet(
            _aggregate_duplicate_groups(
                skew_join(hashed_df, duplicate_hashes, ["hash"], "left_semi")
            ).drop("text"),
            "copies",
        )
        collisions = pin(
            text_groups.groupBy("hash").count().where("count > 1").select("hash")
        )

    verified_groups = measure(
        text_groups.join(collisions.for_join(), "hash", "left_anti")
    )
    grouped_df = skew_join(
        skew_join(fingerprints, collisions, ["hash"], "left_anti"),
        verified_groups,
        ["hash"],
        "left",
    )
    if collisions.count:
        colliding_df = skew_join(hashed_df, collisions, ["hash"], "left_semi")
        grouped_df = grouped_df.unionByName(
            skew_join(
                colliding_df,
                pin(_aggregate_duplicate_groups(colliding_df)),
                ["hash", "text"],
            ).drop("text")
        )
    return grouped_df.selectExpr(
        "key",
        "coalesce(keeper, key) AS keeper",
        "coalesce(group_size, 1) AS group_size",
        "text_sha256",
    )


def _aggregate_duplicate_groups(hashed_df: DataFrame) -> DataFrame:
    canonical_key = expr("min(struct(key.id IS NULL, key)).key AS keeper")
    return hashed_df.groupBy("hash", "text").agg(
        canonical_key, expr("count(*) AS group_size")
    )
