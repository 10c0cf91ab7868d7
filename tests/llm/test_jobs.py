"""Integration tests for the built-in jobs and the corpus pipeline, run against the shared tables."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gasalloc.llm import jobs, jobs_sql
from gasalloc.llm.__main__ import main
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows
from tests.tables import collect_sorted_tuples


@pytest.fixture(scope="module")
def folder(shared_tables):
    return shared_tables("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(Path(folder, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def in_fold(doc_id, n_folds, fold):
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


def run_reference_sql(statement, folder, **tables):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.register(name, pq.read_table(Path(folder, f"{name}.parquet")))
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.fertility_rules, jobs_sql.WORD_COUNTS),
        (jobs.archive_pages, jobs_sql.ARCHIVE_PAGES),
        (jobs.exact_copies, jobs_sql.EXACT_DUPLICATES),
        (jobs.near_copies, jobs_sql.NEAR_DUPLICATES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, folder, job, statement):
    result_df = job(spark, folder)
    expected = run_reference_sql(statement, folder)
    assert_same_rows(
        result_df.select(result_df.columns[: expected.num_columns]), expected
    )


def test_trigram_model_matches_reference_counts_and_beats_unigram_on_held_out_texts(
    spark, folder, texts
):
    held_out = sorted(doc_id for doc_id in texts if in_fold(doc_id, 7, 2))
    expected = run_reference_sql(
        jobs_sql.UNIGRAM_SCORES, folder, held_out=pa.table({"doc_id": held_out})
    )
    scores_df = jobs.language_model_scores(spark, folder)
    assert_same_rows(scores_df.select(expected.column_names), expected)
    [(ids, gain)] = collect_sorted_tuples(
        scores_df.where("held_out"),
        "sort_array(collect_list(doc_id))",
        "sum(score - base_score)",
    )
    assert ids == held_out and gain > 0


def test_token_digests_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in sorted(texts.items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert collect_sorted_tuples(jobs.token_round_trip(spark, folder)) == expected


@pytest.mark.parametrize(
    ("job", "table", "truth", "prediction", "worst_class_accuracy"),
    [
        (jobs.predicted_languages, "documents", "lang", "lang_pred", 0.97),
        (jobs.quality_scores, "labels", "quality", "predicted", 0.92),
        (jobs.toxicity_scores, "labels", "toxic", "predicted", 0.85),
    ],
)
def test_per_class_recall_meets_threshold_on_held_out_fold(
    spark, folder, texts, job, table, truth, prediction, worst_class_accuracy
):
    rows = collect_sorted_tuples(
        job(spark, folder), "doc_id", "held_out", "score BETWEEN 0 AND 1", prediction
    )
    assert [row[:3] for row in rows] == [
        (doc_id, in_fold(doc_id, 3, 1), True) for doc_id in sorted(texts)
    ]
    labels = dict(
        collect_sorted_tuples(jobs.read_table(spark, folder, table), "doc_id", truth)
    )
    label_pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    for label, count in Counter(label for label, _ in label_pairs).items():
        assert label_pairs.count((label, label)) >= worst_class_accuracy * count


def test_source_mix_preserves_corpus_size(spark, folder, texts):
    [(n_rows, corpus_size, sampled_size)] = collect_sorted_tuples(
        jobs.source_mix(spark, folder), "count(*)", "sum(size)", "sum(taken)"
    )
    assert n_rows == len(texts) and sampled_size == pytest.approx(corpus_size, rel=0.03)


def test_each_pipeline_stage_takes_effect(spark, folder, tmp_path):
    docs = jobs.read_table(spark, folder, "documents").unionByName(
        documents(spark, make_edge_case_rows()), True
    )
    columns = docs.columns
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        run_stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id"))
        )
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = id_counts
    assert (
        raw > filtered > exact_deduped > near_deduped
        and set(mixed) < set(near_deduped)
        and max(mixed.values()) > 1
    )
    assert encoded == mixed and collect_sorted_tuples(docs, "every(round_trips)") == [
        (True,)
    ]
    labels = dict(
        collect_sorted_tuples(
            jobs.read_table(spark, folder, "labels"), "doc_id", "quality"
        )
    )
    assert (
        np.mean([(doc_id in filtered) == quality for doc_id, quality in labels.items()])
        > 0.99
    )


def test_pipeline_runs_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        jobs.read_table(spark, folder, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_runs_job_and_retains_output_files(spark, folder, tmp_path):
    main(
        [
            "archive_pages",
            "--data",
            folder,
            "--result",
            str(tmp_path / "rows"),
            "--output",
            str(tmp_path / "warc"),
        ]
    )
    n_indexed = sum(
        len(path.read_text().splitlines())
        for path in (tmp_path / "warc").glob("*.index.jsonl")
    )
    assert spark.read.parquet(str(tmp_path / "rows")).count() == n_indexed > 0
