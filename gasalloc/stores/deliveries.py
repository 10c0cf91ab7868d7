"""Storage for the lines of delivered registry files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasalloc.execution import run_concurrently, pin
from gasalloc.filesystem import join_path
from gasalloc.operators.segments import union_segments
from gasalloc.operators.skew import skew_join
from gasalloc.sources.readers import REGISTRY_COLUMNS
from gasalloc.sources.registry_files import validate_lines
from gasalloc.sources.tables import BatchLog

_LINE_KEY = ["file_name", "line_no"]


class DeliveryStore:
    """Stores valid lines as typed registry rows and quarantines invalid ones.

    A line in either table counts as loaded. If a load fails between its two commits,
    a retry adds only the missing lines.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._accepted = BatchLog(spark, join_path(folder, "registry_rows"))
        self._quarantine = BatchLog(spark, join_path(folder, "rejected_lines"))

    def load(self, lines: DataFrame) -> None:
        """Append the lines that have not been loaded yet."""
        incoming = validate_lines(lines).where("line_no != 1")
        key_dfs = [
            df.select(*_LINE_KEY)
            for df in (self.read(), self.quarantined())
            if df is not None
        ]
        if key_dfs:
            file_names = pin(lines.select("file_name").distinct())
            loaded_keys = skew_join(
                union_segments(*key_dfs), file_names, ["file_name"], "left_semi"
            )
            incoming = incoming.join(loaded_keys, _LINE_KEY, "left_anti")
        run_concurrently(
            self._spark,
            lambda: self._accepted.commit(
                incoming.where("reason IS NULL").select(*_LINE_KEY, *REGISTRY_COLUMNS)
            ),
            lambda: self._quarantine.commit(
                incoming.where("reason IS NOT NULL").select(
                    *_LINE_KEY, "reason", "line_text"
                )
            ),
        )

    def read(self) -> DataFrame | None:
        return self._accepted.read()

    def quarantined(self) -> DataFrame | None:
        """Return the raw rejected lines, each with its ``reason``."""
        return self._quarantine.read()
