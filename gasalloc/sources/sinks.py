"""Write results as CSV for consumers and as Parquet for downstream jobs.

Writes use Spark's overwrite mode, but only replace datasets written by this library, which are
identified by a hidden marker file next to each dataset. Any other existing path is rejected,
so a mistyped output folder cannot cause data loss.

Point-day rows are highly repetitive, so a CSV dataset that is expected to be too large
for a spreadsheet is written as ``.csv.gz``. Smaller datasets are left uncompressed.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

from gasalloc import filesystem
from gasalloc.session import DEFAULT_OPEN_FILES, OPEN_FILES_SETTING

PLAIN_CSV_ROWS_SETTING = "spark.gasalloc.plainCsvRows"
DEFAULT_PLAIN_CSV_ROWS = 1_000_000

# Use standard quoting and no trimming, so that every code round-trips unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Limit the file size, because a multiline CSV file is not splittable and is read by a single task.
_CSV_WRITE_OPTIONS = {**_CSV_DIALECT, "maxRecordsPerFile": 2_000_000}
# Short random matches in numeric data take more space than literal digits. FILTERED skips them, but only at level 4+.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "zlib.compress.strategy": "FILTERED",
}


class OutputPathConflictError(ValueError):
    """Raised when an output path already exists and was not written by this library."""


def _claim_output_path(spark: SparkSession, path: str) -> None:
    parent, name = posixpath.split(path.rstrip("/"))
    marker_path = posixpath.join(parent, f".{name}.gasalloc")
    if not filesystem.exists(spark, marker_path):
        if filesystem.exists(spark, path):
            raise OutputPathConflictError(
                f"{path} exists and is not an earlier result; choose another output folder"
            )
        filesystem.write_text(spark, marker_path, "")


def _build_writer(
    df: DataFrame, path: str, partition_by: Sequence[str], replace: bool = True
) -> DataFrameWriter:
    # The setting is never restored: a write in another thread may already have been planned without its sort.
    if partition_by and df.sparkSession.conf.get(OPEN_FILES_SETTING, None) is None:
        df.sparkSession.conf.set(OPEN_FILES_SETTING, DEFAULT_OPEN_FILES)
    writer = df.write.partitionBy(*partition_by)
    if not replace:
        return writer
    _claim_output_path(df.sparkSession, path)
    # A dynamic overwrite would leave stale partitions for which the new result has no rows.
    return writer.mode("overwrite").option("partitionOverwriteMode", "static")


def _csv_options(
    spark: SparkSession, expected_rows: int
) -> dict[str, str | int | bool]:
    max_uncompressed_rows = int(
        spark.conf.get(PLAIN_CSV_ROWS_SETTING, str(DEFAULT_PLAIN_CSV_ROWS))
    )
    return (
        _CSV_WRITE_OPTIONS | _GZIP_OPTIONS
        if expected_rows > max_uncompressed_rows
        else _CSV_WRITE_OPTIONS
    )


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace: bool = True,
    expected_rows: int = 0,
) -> None:
    """Write a CSV dataset partitioned by the ``partition_by`` columns.

    If ``replace`` is false, the write fails when the dataset already exists.
    ``expected_rows`` may be an estimate; it only determines whether the files are compressed.
    """
    _build_writer(df, path, partition_by, replace).options(
        **_csv_options(df.sparkSession, expected_rows)
    ).csv(path)


def overwrite_csv_partition(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    value: str,
    expected_rows: int = 0,
) -> None:
    """Overwrite only the partition of a CSV dataset in which the first ``partition_by`` column equals ``value``."""
    partition_column, *subpartition_columns = partition_by
    options = _csv_options(df.sparkSession, expected_rows)
    _build_writer(df.drop(partition_column), path, subpartition_columns).options(
        **options
    ).csv(filesystem.join_path(path, f"{partition_column}={value}"))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset written by :func:`write_csv`, losslessly and in the schema's column order."""
    # Read dates as strings, because a cast is much faster than the CSV reader's date parser.
    date_columns = {
        field.name for field in schema if isinstance(field.dataType, DateType)
    }
    fields = [
        StructField(field.name, StringType()) if field.name in date_columns else field
        for field in schema
    ]
    df = (
        spark.read.schema(StructType(fields))
        .options(multiLine=True, **_CSV_DIALECT)
        .csv(path)
    )
    return df.selectExpr(
        *(
            f"date({name}) AS {name}" if name in date_columns else name
            for name in schema.names
        )
    )


def publish_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace: bool = True,
    expected_rows: int = 0,
) -> DataFrame:
    """Write a CSV dataset and read it back."""
    write_csv(df, path, partition_by, replace, expected_rows)
    return read_csv(df.sparkSession, path, df.schema)


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    _build_writer(df, path, partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def write_profile_years(raw_profiles: DataFrame, root: str) -> None:
    """Write raw load profiles as CSV partitioned by ``anno``, or as a single header-only file if there are no rows."""
    write_csv(raw_profiles, root, () if raw_profiles.isEmpty() else ("anno",))
