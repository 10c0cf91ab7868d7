"""Read CSV and Parquet inputs and resolve their columns by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from gasalloc import filesystem
from gasalloc.operators.segments import union_segments
from gasalloc.periods import Period
from gasalloc.sources import schemas
from gasalloc.sources.csv_checks import CSV_READ_OPTIONS, has_multiline_records

_YEAR_FOLDER_GLOB = "{[0-9][0-9][0-9][0-9],anno=*[0-9]}"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def conform_to_schema(
    raw_df: DataFrame, schema: StructType, label: str = "the input"
) -> DataFrame:
    """Select the schema's columns by name, ignoring case and order, and cast them to the schema's types."""
    fields_by_name = {field.name.lower(): field for field in raw_df.schema}
    source_fields = {
        name: fields_by_name.get(name)
        or fields_by_name.get(schemas.COLUMN_ALIASES.get(name))
        for name in schema.names
    }
    missing_columns = [
        name for name, source_field in source_fields.items() if source_field is None
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{label} lacks the required columns: {', '.join(missing_columns)}"
        )
    if raw_df.schema == schema:
        return raw_df
    return raw_df.selectExpr(
        *(
            f"{_build_cast_expr(source_fields[field.name], field.dataType)} AS {field.name}"
            for field in schema
        )
    )


def _build_cast_expr(source_field: StructField, target_type: DataType) -> str:
    column = f"`{source_field.name}`"
    cast_expr = f"try_cast({column} AS {target_type.simpleString()})"
    if isinstance(source_field.dataType, FractionalType) and isinstance(
        target_type, StringType
    ):
        # A code stored as a float must not be formatted as '101.0' or '1.2E13'.
        integer_expr = f"try_cast({column} AS DECIMAL(38, 0))"
        return f"IF({integer_expr} = {column}, CAST({integer_expr} AS STRING), {cast_expr})"
    return cast_expr


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header, raising if a record has missing fields, extra fields or invalid quoting.

    Every column is read as a string, which preserves leading zeros in codes. All files in a folder
    must share a header; a mismatch fails the read rather than shifting columns. Files are
    split across tasks unless multiline records are detected.
    """
    header_df = spark.read.csv(path, **CSV_READ_OPTIONS)
    conform_to_schema(header_df, schema, path)
    raw_df = spark.read.csv(
        path,
        header_df.schema,
        multiLine=has_multiline_records(spark, path, header_df.schema),
        **CSV_READ_OPTIONS,
    )
    return conform_to_schema(raw_df, schema, path)


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or folder as Parquet if it or its first data file ends in ``.parquet``, otherwise as CSV."""
    name = (
        path
        if path.endswith((".parquet", ".csv"))
        else filesystem.find_first_data_file(spark, path) or path
    )
    if name.endswith(".parquet"):
        return conform_to_schema(spark.read.parquet(path), schema, path)
    return scan_csv(spark, path, schema)


def scan_profile_years(
    spark: SparkSession, root: str, window: Period | None = None
) -> DataFrame:
    """Read the load profiles, pruning year partitions that do not overlap ``window``.

    Partition folders are named ``2024`` or ``anno=2024`` and may have different headers.
    A path without such folders is read as a single table.
    """

    def scan(*path_parts: str) -> DataFrame:
        return scan_table(
            spark, filesystem.join_path(root, *path_parts), schemas.PROFILES
        )

    year_folders = filesystem.list_names(spark, root, _YEAR_FOLDER_GLOB)
    if not year_folders:
        return scan()
    selected_folders = [
        name
        for name in year_folders
        if window is None or int(name.rpartition("=")[2]) in window.years
    ]
    return (
        union_segments(*map(scan, selected_folders))
        if selected_folders
        else scan(year_folders[0]).limit(0)
    )
