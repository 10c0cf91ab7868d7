"""Track completed months in a progress file in the run's output folder."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from gasalloc import filesystem

_FILE_NAME = "_progress.json"


@dataclass
class RunProgress:
    """A run's arguments, its current attempt, and the attempt that completed each month."""

    arguments: dict[str, str]
    attempt: int = 1
    completed: dict[str, int] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RunProgress | None:
        """Load the saved progress, if any. A truncated file is treated as missing, so its months are reprocessed."""
        path = filesystem.join_path(folder, _FILE_NAME)
        if not filesystem.exists(spark, path):
            return None
        try:
            return cls(**json.loads(filesystem.read_text(spark, path)))
        except json.JSONDecodeError:
            return None

    def save(self, spark: SparkSession, folder: str) -> None:
        filesystem.write_text(
            spark,
            filesystem.join_path(folder, _FILE_NAME),
            json.dumps(asdict(self), indent=2),
        )
