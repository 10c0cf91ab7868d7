"""Base class for streaming jobs: file source, checkpointing and replay of a stored table."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from gasalloc.execution import create_scratch_folder
from gasalloc.filesystem import join_path, list_names, read_parquet_columns, read_text
from gasalloc.sources.scans import MissingColumnsError

_FOOTER_READER_THREADS = 16


class StreamJob(ABC):
    """Streams Parquet files from an input directory and maintains its tables under ``folder``.

    After a failure, Spark retries a micro-batch with the same id and the same rows. Every write
    is committed under that id, so each batch is applied exactly once across restarts.
    A file with a missing column fails the job before anything is written; replace it and restart.
    """

    schema: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Transform the raw input stream."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self,
        input_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 minute'), or with ``availableNow`` if omitted."""
        # By default Spark skips files over a week older than the newest, which could exclude restored files.
        reader = self.spark.readStream.schema(self.schema).option("maxFileAge", "3650d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            self.prepare(reader.parquet(input_dir))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.folder, "checkpoint"))
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._check_and_apply)
            .start()
        )

    def _check_and_apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with ThreadPoolExecutor(_FOOTER_READER_THREADS) as pool:
            list(pool.map(self._require_columns, self._files_of(batch_id)))
        self.apply(batch_df, batch_id)

    def _files_of(self, batch_id: int) -> list[str]:
        """List the batch's input files from the checkpoint's source log, as its DataFrame does not expose them."""
        log_dir = join_path(self.folder, "checkpoint", "sources", "0")
        names = (
            name
            for name in list_names(self.spark, log_dir, "[0-9]*")
            if int(name.partition(".")[0]) >= batch_id
        )
        lines = (
            line
            for name in names
            for line in read_text(self.spark, join_path(log_dir, name)).splitlines()[1:]
        )
        return [
            unquote(entry["path"])
            for entry in map(json.loads, lines)
            if entry["batchId"] >= batch_id
        ]

    def _require_columns(self, path: str) -> None:
        """Raise on missing columns, which Spark would read as nulls. Partition columns in the path count as present."""
        partition_columns = (
            part.partition("=")[0] for part in path.split("/")[:-1] if "=" in part
        )
        available_columns = {
            name.lower()
            for name in (*read_parquet_columns(self.spark, path), *partition_columns)
        }
        if missing_columns := [
            name for name in self.schema.names if name not in available_columns
        ]:
            raise MissingColumnsError(
                f"{path} lacks the required columns: {', '.join(missing_columns)}"
            )

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that arrived since the last run, stop, and return the result."""
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()
        if not self._has_batches():
            raise ValueError(
                f"there is no result yet: no file has arrived in {input_dir}"
            )
        return self.result()

    def _has_batches(self) -> bool:
        return bool(
            list_names(
                self.spark, join_path(self.folder, "checkpoint", "offsets"), "[0-9]*"
            )
        )

    def replay(self, raw_df: DataFrame, deliveries: int = 3) -> DataFrame:
        """Run a new job over all rows of a stored table and return its result.

        Rows are hashed into ``deliveries`` buckets regardless of event time. The job stops after
        each bucket and resumes from its checkpoint for the next, as a scheduled job would.
        """
        if self._has_batches():
            raise ValueError(
                f"{self.folder} holds a job already; a replay would add the same rows to it again"
            )
        input_dir = create_scratch_folder(self.spark, "inbox")
        bucket = pmod(xxhash64(*raw_df.columns), lit(deliveries))
        for bucket_id in range(deliveries):
            raw_df.where(bucket == bucket_id).write.mode("append").parquet(input_dir)
            self.start(input_dir).awaitTermination()
        return self.result()


def latest_batch_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each key."""
    value_columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*value_columns), "batch_id").alias("latest"))
        .select(*keys, "latest.*")
    )
