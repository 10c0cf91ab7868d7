"""Tests for resuming a multi-stage pipeline, using stub stages and a simulated failure."""

import pytest
from pyspark.errors import PySparkException

from gasalloc.llm.stages import run_stages
from tests.tables import collect_sorted_tuples


@pytest.fixture
def calls():
    return []


@pytest.fixture
def run(spark, tmp_path, calls):
    """Run one filter stage per condition, reusing the same output directory, and return the final document IDs."""

    def make_filter_stage(name, condition):
        def filter_documents(spark, docs, data_dir):
            calls.append(name)
            return docs.where(condition)

        return name, filter_documents

    def run_pipeline(num_docs, **conditions):
        corpus_dir = tmp_path / f"corpus_{num_docs}"
        spark.range(num_docs, numPartitions=1).toDF("doc_id").write.parquet(
            str(corpus_dir / "documents.parquet"), "ignore"
        )
        stages = [make_filter_stage(*pair) for pair in conditions.items()]
        *_, last_result = run_stages(
            spark, stages, str(corpus_dir), str(tmp_path / "out")
        )
        return [doc_id for (doc_id,) in collect_sorted_tuples(last_result.rows)]

    return run_pipeline


def test_restart_reruns_only_failed_stage(run, calls):
    with pytest.raises(PySparkException, match="power cut"):
        run(
            10,
            even="doc_id % 2 = 0",
            small="assert_true(doc_id < 5, 'power cut') IS NULL",
        )
    for _ in range(2):
        assert run(10, even="doc_id % 2 = 0", small="doc_id < 5") == [0, 2, 4]
    assert calls == ["even", "small", "small"]


def test_checkpoints_are_invalidated_when_corpus_or_upstream_stages_change(run):
    assert run(10, even="doc_id % 2 = 0", small="doc_id < 5") == [0, 2, 4]
    assert run(3, even="doc_id % 2 = 0", small="doc_id < 5") == [0, 2]
    assert run(3, none="doc_id < 0", small="doc_id < 5") == []
