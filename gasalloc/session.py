"""SparkSession setup for the CLI and local development."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Keeping one writer open per output partition avoids sorting each task's point-days by the partition columns.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
DEFAULT_OPEN_FILES = "80"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # A run creates many small query plans that share much of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    OPEN_FILES_SETTING: DEFAULT_OPEN_FILES,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Under ``spark-submit``, leave the master and resource sizing to the cluster.

    The library also works with any other classic session that has adaptive query execution enabled (the default).
    """
    builder = SparkSession.builder.appName("gasalloc").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
