"""Predefined corpus jobs over a directory with the Parquet tables ``documents``, ``labels`` and ``pages``.

Each job takes a SparkSession and the data directory, and returns one row per document or page. Jobs that
train a model exclude a fixed fold of the documents and flag it as ``held_out`` for evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    length,
    regexp_extract,
    sha1,
    size,
    substring_index,
    when,
)

from gasalloc import filesystem
from gasalloc.execution import create_scratch_folder
from gasalloc.llm import bpe, exact_dedup, fertility, minhash, mixing, warc
from gasalloc.llm.examples import attach_labels
from gasalloc.llm.language_id import LanguageIdentifier
from gasalloc.llm.language_model import LanguageModel
from gasalloc.llm.quality_classifier import QualityClassifier
from gasalloc.llm.toxicity import ToxicityModel

MIXTURE = mixing.Mixture(weights=(5, 2, 1), share=1.0, max_repeats=3)

_REPARTITION_SIZE_RANGE = range(8 * 1024**2, 128 * 1024**2)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table. A single medium-sized file may have only one row group, so repartition it across all cores."""
    path = filesystem.join_path(data_dir, f"{table_name}.parquet")
    df = spark.read.parquet(path)
    if (
        filesystem.is_file(spark, path)
        and filesystem.get_total_bytes(spark, path) in _REPARTITION_SIZE_RANGE
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_byte_bpe(tokenizer_dir: str | None = None) -> bpe.MergeList:
    return bpe.MergeList.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )


def _is_held_out(folds: int = 3, fold: int = 1) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )


def _load_labelled_examples(
    docs: DataFrame, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_table(docs.sparkSession, data_dir, "labels").where(~_is_held_out())
    return attach_labels(docs, labels, label_column)


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labelled documents in ``data_dir``."""
    return QualityClassifier.train(
        _load_labelled_examples(
            read_table(spark, data_dir, "documents"), data_dir, "quality"
        )
    )


def fertility_rules(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Check every document against the length, repetition and fertility rules, using two public vocabularies."""
    filenames = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
    vocabularies = [
        fertility.Vocabulary.from_file(resolve_tokenizer_path(filename, tokenizer_dir))
        for filename in filenames
    ]
    return fertility.apply_filter_rules(
        read_table(spark, data_dir, "documents"), vocabularies
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to indexed WARC archives under ``output``, read them back and return each record's metadata."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), create_scratch_folder(spark, "streams")
    )
    records = warc.read_records(
        warc.normalise_archives(
            archives, output or create_scratch_folder(spark, "members")
        )
    )
    # A revisit record has no payload, only the length and digest of the original payload.
    is_response = col("fields")["warc-type"] == "response"
    declared_length = regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    declared_digest = substring_index(col("fields")["warc-payload-digest"], ":", -1)
    return records.select(
        expr("bigint(fields['page-id']) AS page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_length)
        .alias("payload_bytes"),
        when(is_response, sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        expr("fields['warc-type'] AS record_type"),
        expr("bigint(fields['refers-to-page-id']) AS refers_to"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a trigram model on six of seven folds, save it under ``output``, and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7, fold=2)
    scores = LanguageModel.train(
        docs.where(~held_out), output or create_scratch_folder(spark, "trigrams")
    ).score(docs)
    return scores.select("doc_id", held_out, *scores.columns[1:])


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and predict each document's language from its text."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageIdentifier.train(docs.where(~_is_held_out())).predict(docs)
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score", "family")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; return the token count and digests of the token IDs and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_byte_bpe(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on ``labels.quality`` and score every document."""
    scores = quality_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scores.select("doc_id", _is_held_out(), "score", "predicted")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that are exact duplicates after whitespace normalisation."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on ``labels.toxic``, score every document and count its toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    scores = ToxicityModel.train(
        _load_labelled_examples(docs, data_dir, "toxic")
    ).score(docs)
    return scores.select(
        "doc_id",
        _is_held_out(),
        "score",
        "predicted",
        size("passages").alias("n_passages"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mixture, cycling through source weights 5, 2, 1."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked, directly or transitively, by at least 80% word bigram overlap."""
    return minhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), minhash.MinHash(shingle_words=2)
    )


JOBS = {
    job.__name__: job
    for job in (
        fertility_rules,
        archive_pages,
        language_model_scores,
        predicted_languages,
        token_round_trip,
        quality_scores,
        exact_copies,
        toxicity_scores,
        source_mix,
        near_copies,
    )
}
