"""Default settlement calendar for the built-in jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from gasalloc.execution import create_scratch_folder
from gasalloc.filesystem import join_path
from gasalloc.periods import Period

# Current settlement period.
WINDOW = Period(date(2024, 1, 15), date(2024, 3, 10))
# The final run also covers dates before the primary registry starts.
FINAL_WINDOW = Period(date(2023, 12, 15), WINDOW.end)
GAS_YEAR = Period(date(2023, 10, 1), date(2024, 9, 30))
ACCOUNTING_YEAR = Period(date(2024, 1, 1), date(2024, 12, 31))
# Cutover date from the fallback registry to the primary registry.
CUT_OVER = date(2024, 1, 1)
# Provisional run date. Weather issued on or after it is late-arriving data; also the models' train/test split date.
PROVISIONAL_RUN_DAY = date(2024, 2, 15)
PROVISIONAL_RUN_STAMP = f"{PROVISIONAL_RUN_DAY:%Y%m%d}"


def destination(spark: SparkSession, output: str | None, subfolder: str) -> str:
    """Return the path of ``subfolder`` under ``output``, defaulting to an application-scoped scratch folder."""
    return join_path(output or create_scratch_folder(spark, "output"), subfolder)
