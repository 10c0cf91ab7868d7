"""Utilities for materializing, sizing and repartitioning intermediate DataFrames.

Every operation here that truncates lineage writes to the shared directory set by
``spark.checkpoint.dir``, so executor loss never causes data loss. The library's only
broadcast hint is in :meth:`CheckpointedTable.for_join`, guarded by a size check.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gasalloc import filesystem

BROADCAST_LIMIT_SETTING = "spark.gasalloc.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
ROWS_PER_TASK_SETTING = "spark.gasalloc.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 4_000_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SIZE_METRICS = "gasalloc_size"
_SINGLE_PARTITION_MAX_BYTES = 2 * 1024 * 1024
_MIN_BYTES_PER_ROW = 10
_CHUNKS_PER_TASK = 40


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors; it must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = filesystem.make_temporary_folder(
            spark, f"file://{tempfile.gettempdir()}", "gasalloc"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory in shared storage that is deleted when the Spark application exits."""
    return filesystem.make_temporary_folder(
        spark, get_shared_folder(spark), f"gasalloc-{label}"
    )


def materialize_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Write an intermediate DataFrame as Parquet and read it back.

    Intended for large, reused DataFrames and iterative jobs: downstream plans scan
    the files directly, with column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = filesystem.join_path(create_scratch_folder(spark, label), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class CheckpointedTable:
    """A reliably checkpointed DataFrame with its row count and broadcast eligibility; see :func:`pin`."""

    rows: DataFrame
    count: int
    is_small: bool

    def for_join(
        self, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the table as the smaller side of a join, broadcasting it only if it fits the broadcast limit.

        Larger tables use a shuffle join. Reading from a checkpoint gives the table its own
        exchange, which adaptive query execution needs to split skewed partitions on the other side.
        ``transform`` may filter, project or aggregate the table first; it must not add rows.
        """
        if self.is_small:
            return broadcast(transform(self.rows) if transform else self.rows)
        return prepare_lookup(transform(self.rows)) if transform else self.rows


def _estimate_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _estimate_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, (ArrayType, MapType)):
        return f"16 + coalesce(16 * cardinality({value_sql}) + octet_length(to_json({value_sql})), 0)"
    return "8"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _size_metric_columns(rows: DataFrame) -> list[Column]:
    row_size_sql = " + ".join(
        _estimate_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return [
        expr("count(*) AS row_count"),
        expr(f"coalesce(sum(16 + {row_size_sql}), 0) AS bytes"),
    ]


def _build_checkpointed_table(
    rows: DataFrame, row_count: int, size_bytes: int
) -> CheckpointedTable:
    broadcast_limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    # Coalesce tiny tables to one partition so that later aggregations avoid a shuffle.
    return CheckpointedTable(
        rows.coalesce(1) if size_bytes <= _SINGLE_PARTITION_MAX_BYTES else rows,
        row_count,
        size_bytes <= broadcast_limit,
    )


def pin(rows: DataFrame) -> CheckpointedTable:
    """Checkpoint a DataFrame and, in the same pass, check its estimated in-memory size against the broadcast limit.

    Metrics are collected in the write stage, where Spark counts each partition once even if its task is retried.
    """
    observed_df = rows.observe(_SIZE_METRICS, *_size_metric_columns(rows))
    checkpointed_df = checkpoint(observed_df)
    # An Observation would wait for a listener event, which a busy application may drop.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply(_SIZE_METRICS)
    return _build_checkpointed_table(
        checkpointed_df, metrics.getLong(0), metrics.getLong(1)
    )


def measure(rows: DataFrame) -> CheckpointedTable:
    """Collect the same metrics as :func:`pin` for a file-backed DataFrame that needs no checkpoint."""
    [(row_count, size_bytes)] = rows.agg(*_size_metric_columns(rows)).collect()
    return _build_checkpointed_table(rows, row_count, size_bytes)


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare the smaller side of a join; see :meth:`CheckpointedTable.for_join`."""
    return pin(rows).for_join()


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def _estimate_partition_count(rows: DataFrame, fanout: Column | int) -> int:
    """Estimate the partition count for the configured output rows per task, with at least one partition per core."""
    [(output_row_count,)] = rows.agg(zeroifnull(F.sum(lit(fanout)))).collect()
    spark = rows.sparkSession
    return max(
        math.ceil(output_row_count / _get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def _can_skip_row_count(rows: DataFrame, max_fanout: float) -> bool:
    """Return whether the plan's sources are so small that counting rows would cost more than it could save.

    Joined lookup tables that were checkpointed are excluded from the estimate.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    first_leaf, *other_leaves = (leaves.apply(index) for index in range(leaves.size()))
    sources = [
        first_leaf,
        *(leaf for leaf in other_leaves if leaf.nodeName() != "LogicalRDD"),
    ]
    estimated_row_count = (
        sum(int(leaf.computeStats().sizeInBytes()) for leaf in sources)
        // _MIN_BYTES_PER_ROW
    )
    return (
        estimated_row_count
        <= spark.sparkContext.defaultParallelism
        * _get_rows_per_task(spark)
        / max(max_fanout, 1)
    )


def _choose_partition_count(
    rows: DataFrame, fanout: Column | int, max_fanout: float | None
) -> int:
    if max_fanout is not None and _can_skip_row_count(rows, max_fanout):
        return rows.sparkSession.sparkContext.defaultParallelism
    return _estimate_partition_count(rows, fanout)


def spread(
    rows: DataFrame, fanout: Column | int, max_fanout: float | None = None
) -> DataFrame:
    """Repartition a DataFrame before each row is expanded into ``fanout`` rows.

    Spark sizes tasks by input bytes, but one registry split can expand into billions of point-days.
    Counting the output first lets the partition count scale with it instead of the current cluster size.
    If ``max_fanout``, the upper bound for any row, is provided, small inputs skip the count.
    """
    return rows.repartition(_choose_partition_count(rows, fanout, max_fanout))


def repartition_by_keys(
    rows: DataFrame, keys: list[str], max_fanout: int, row_fanout: Column | None = None
) -> DataFrame:
    """Hash-partition an aggregation result by ``keys``, sizing partitions as in :func:`spread`.

    The caller must bound the rows per key. The input is checkpointed before counting so the aggregation runs once.
    If most rows expand into far fewer than ``max_fanout`` rows, pass the per-row count as ``row_fanout``.
    """
    if _can_skip_row_count(rows, max_fanout):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *keys
        )
    rows = checkpoint(rows)
    return rows.repartition(
        _estimate_partition_count(
            rows, max_fanout if row_fanout is None else row_fanout
        ),
        *keys,
    )


def sort_for_compression(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort within partitions before rows are expanded so that the output compresses well.

    The single-row generator is an optimization barrier, because Catalyst eliminates a sort directly below a join.
    Partitioning is preserved, so a downstream aggregation needs no additional shuffle.
    """
    return (
        rows.sortWithinPartitions(*keys)
        .selectExpr("*", "explode(array(1)) AS once")
        .drop("once")
    )


def repartition_sorted(
    rows: DataFrame, keys: list[str], fanout: Column | int, max_fanout: float
) -> DataFrame:
    """Range-partition and sort by ``keys``, sizing partitions as in :func:`spread`.

    Rows with equal keys stay adjacent for any partition count. Row position is the tiebreaker, so a hot key can still
    span partitions. Positions are assigned after sorting by all columns, which keeps task retries deterministic.
    """
    sorted_df = rows.sortWithinPartitions(*dict.fromkeys([*keys, *rows.columns]))
    indexed_df = sorted_df.withColumn("position", monotonically_increasing_id())
    partitioned_df = indexed_df.repartitionByRange(
        _choose_partition_count(rows, fanout, max_fanout), *keys, "position"
    )
    return sort_for_compression(partitioned_df.drop("position"), *keys)


def replicate_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by the value in ``count_col``, splitting large counts across tasks.

    The input is evaluated twice, so it should be materialized or cheap to compute.
    """
    chunk_size = math.ceil(_get_rows_per_task(rows.sparkSession) / _CHUNKS_PER_TASK)
    chunks_df = rows.selectExpr(
        "*", f"explode(sequence({count_col}, 1, -{chunk_size})) AS remaining"
    )
    copy_count = least("remaining", lit(chunk_size))
    replicated_df = spread(chunks_df, copy_count).select(
        "*", explode(sequence(lit(1), copy_count)).alias("copy")
    )
    return replicated_df.drop(count_col, "remaining", "copy")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each action in the block completes.

    Otherwise the files remain until the next garbage collection, so disk usage accumulates across a job's steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
