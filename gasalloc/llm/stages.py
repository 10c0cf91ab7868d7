"""Run a pipeline of stages over a corpus, checkpointing each result so that a failed application can resume.

Each stage attempt writes to its own folder, named after its input path, and adds a completion marker
on success. Nothing is ever overwritten, and recomputing a stage invalidates all downstream stages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gasalloc import filesystem
from gasalloc.llm.jobs import read_table

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_COMPLETE = "_COMPLETE"


class StageResult(NamedTuple):
    """A stage's output rows and the Parquet folder that stores them."""

    name: str
    path: str
    rows: DataFrame


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> Iterator[StageResult]:
    """Run the stages in order and yield each result, starting from the ``documents`` table in ``data_dir``.

    Stages already completed under ``output_dir`` are skipped, even if the input tables or stage
    settings have since changed. Use a new output folder to pick up such changes.
    """
    df = read_table(spark, data_dir, "documents")
    path = filesystem.qualify_path(spark, data_dir)
    for name, transform in stages:
        stage_dir = filesystem.join_path(output_dir, name)
        input_id = uuid.uuid5(uuid.NAMESPACE_URL, path).hex
        path = _find_completed_attempt(spark, stage_dir, input_id) or _write_attempt(
            transform(spark, df, data_dir), stage_dir, input_id
        )
        path = filesystem.qualify_path(spark, path)
        df = spark.read.parquet(path)
        yield StageResult(name, path, df)


def _find_completed_attempt(
    spark: SparkSession, stage_dir: str, input_id: str
) -> str | None:
    attempts = (
        filesystem.join_path(stage_dir, name)
        for name in filesystem.list_names(spark, stage_dir, f"{input_id}-*")
    )
    return next(
        (
            path
            for path in attempts
            if filesystem.exists(spark, filesystem.join_path(path, _COMPLETE))
        ),
        None,
    )


def _write_attempt(df: DataFrame, stage_dir: str, input_id: str) -> str:
    path = filesystem.join_path(stage_dir, f"{input_id}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    filesystem.write_text(df.sparkSession, filesystem.join_path(path, _COMPLETE), "")
    return path
