"""Build compact document keys, and deduplicate or replicate documents by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from gasalloc.execution import measure, materialize_to_parquet
from gasalloc.operators.skew import skew_join


def clean_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key(id_column: str, *content_columns: Column) -> Column:
    """Build a struct of ``id`` and a content hash, which distinguishes rows even if IDs are null or duplicated."""
    return struct(
        col(id_column).alias("id"), xxhash64(*content_columns).alias("content")
    )


def replicate_documents(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Return the requested number of copies of each document, preserving all columns.

    ``copy_counts`` has one row per ``key``, with its input row count (``rows``) and target row count
    (``copies``). Only keys whose counts differ are joined, which avoids shuffling the text as long as
    the measured size of that key set is small.
    """
    changed_counts = materialize_to_parquet(
        copy_counts.where("rows != copies").select("key", "rows", "copies"), "decisions"
    )
    keyed_df = docs.select(key.alias("key"), struct("*").alias("document"))
    joined_df = skew_join(keyed_df, measure(changed_counts), ["key"], "left")
    needs_dedup = "rows > 1 AND copies > 0"
    selected_df = joined_df.where(f"rows IS NULL OR NOT ({needs_dedup})")
    if not changed_counts.where(needs_dedup).isEmpty():
        duplicates_df = skew_join(
            keyed_df, measure(changed_counts.where(needs_dedup)), ["key"]
        )
        selected_df = selected_df.unionByName(duplicates_df.dropDuplicates(["key"]))
    replicated_df = selected_df.selectExpr(
        "document", "explode(array_repeat(0, int(coalesce(copies, 1))))"
    )
    return replicated_df.select("document.*")


def deduplicate_by_key(
    docs: DataFrame, key: Column, keep_flags: DataFrame
) -> DataFrame:
    """Return one row per ``key`` flagged as ``kept``. ``keep_flags`` must have a row for every row of ``docs``."""
    copy_counts = keep_flags.groupBy("key").agg(
        expr("count(*) AS rows"), expr("max(bigint(kept)) AS copies")
    )
    return replicate_documents(docs, key, copy_counts)
