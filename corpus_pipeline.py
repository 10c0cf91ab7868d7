"""Pipeline that converts raw documents into token ids for a training data mixture.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the document schema, so a stage can be rerun or inspected independently.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gasalloc.execution import materialize_to_parquet
from gasalloc.llm import bpe, exact_dedup, jobs, minhash, mixing
from gasalloc.llm.stages import run_stages
from gasalloc.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return jobs.quality_classifier(spark, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates with MinHash (5-word shingles, threshold 0.8) and keep the smallest id per cluster."""
    return minhash.drop_near_duplicates(
        docs, minhash.MinHash(shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target; upsampled documents appear as duplicate rows."""
    return mixing.mix_corpus(docs, jobs.MIXTURE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, token count, and whether decoding reproduces its text."""
    return bpe.round_trip(docs, jobs.load_byte_bpe()).selectExpr(
        "doc_id",
        "source",
        "length(token_ids) div 4 AS n_tokens",
        "token_ids",
        "decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = materialize_to_parquet(stage_fn(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and persist each stage's output. Rerunning after a failure skips completed stages."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents and labels"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder in which each stage's result is kept",
    )
    arguments = parser.parse_args(argv)
    for result in run_stages(
        SparkSession.getActiveSession() or build_session(),
        STAGES,
        arguments.data,
        arguments.output,
    ):
        print(f"{result.name}: {result.rows.count()} rows in {result.path}", flush=True)


if __name__ == "__main__":
    main()
