"""Validate that every record of a CSV input is well-formed before a job uses it.

Spark's reader pads truncated lines with nulls and does not detect errors in pruned columns.
A registry row could therefore lose its dates and be silently dropped from a run that still reports success.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    input_file_name,
    isnotnull,
    left,
    lit,
    when,
)
from pyspark.sql.types import StructType

CSV_READ_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}

# A field is either quoted or does not start with a quote. Possessive quantifiers keep matching linear in line length.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'
_MULTILINE_START_PATTERN = rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}'
_MULTILINE_END_PATTERN = rf'{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+'
_MULTILINE_CONTINUATION_PATTERN = (
    rf'{_QUOTED_TEXT_PATTERN}(?:",{_MULTILINE_START_PATTERN})?'
)
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_MAX_EXCERPT_CHARS = 200


class MalformedCsvError(ValueError):
    """Raised when a CSV record has invalid quoting or its field count does not match the header."""


def has_multiline_records(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Return whether any record has a line break inside quotes. Raise if any record is malformed.

    Usually every line is a complete record, which a single splittable text scan confirms.
    The files are parsed in multiline mode only if that check fails.
    """
    text_df = spark.read.text(path)
    # Partition columns come from folder names and are not stored in the files.
    file_schema = StructType(
        [field for field in schema if field.name not in text_df.columns[1:]]
    )
    lines = text_df.select(col("_metadata.file_path").alias("file"), "value")
    is_complete = _matches(
        rf"(?:{_FIELD_PATTERN},){{{len(file_schema) - 1}}}{_FIELD_PATTERN}|\s*+"
    )
    if lines.where(~is_complete).count() == 0:
        return False
    _validate_balanced_quotes(lines.withColumn("whole", is_complete))
    records = spark.read.csv(
        path,
        StructType([*file_schema]).add(_CORRUPT_RECORD_COLUMN, "string"),
        multiLine=True,
        **CSV_READ_OPTIONS,
    )
    for record in (
        records.withColumn("_file", input_file_name())
        .where(isnotnull(_CORRUPT_RECORD_COLUMN))
        .head(1)
    ):
        raise MalformedCsvError(
            f"{record['_file']} has a record without {len(file_schema)} fields: {record[_CORRUPT_RECORD_COLUMN][:_MAX_EXCERPT_CHARS]!r}"
        )
    return True


def _matches(pattern: str) -> Column:
    return col("value").rlike(rf"\A(?:{pattern})\z")


def _validate_balanced_quotes(lines: DataFrame) -> None:
    """Raise if a quoted field is not properly closed, since later records would be parsed as part of it."""
    opens_quote, closes_quote, continues_quote = map(
        _matches,
        (
            _MULTILINE_START_PATTERN,
            _MULTILINE_END_PATTERN,
            _MULTILINE_CONTINUATION_PATTERN,
        ),
    )
    is_malformed = ~(col("whole") | opens_quote | closes_quote | continues_quote)
    file_stats = lines.groupBy("file").agg(
        count_if(opens_quote & ~closes_quote & ~continues_quote).alias("opening"),
        count_if(closes_quote & ~opens_quote).alias("closing"),
        count_if(opens_quote & closes_quote).alias("either"),
        F.max(when(is_malformed, left("value", lit(_MAX_EXCERPT_CHARS)))).alias(
            "stray"
        ),
    )
    has_unbalanced_quotes = (
        "opening > closing + either OR (closing = 0 AND (opening + either) % 2 = 1)"
    )
    for row in file_stats.where(f"stray IS NOT NULL OR {has_unbalanced_quotes}").head(
        1
    ):
        problem = (
            "a quote that is never closed"
            if row.stray is None
            else f"a malformed line: {row.stray!r}"
        )
        raise MalformedCsvError(f"{row.file} has {problem}")
