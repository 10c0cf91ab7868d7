"""Validate the lines of raw registry files, each of which has its own header.

Spark's CSV reader uses one header for a whole folder and tolerates invalid quoting. This module
parses the headers into a small lookup table, joins it to the lines, and validates quoting strictly.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, regexp_replace, when

from gasalloc.execution import pin
from gasalloc.functions.cleaning import is_not_missing
from gasalloc.operators.skew import skew_join
from gasalloc.sources import schemas
from gasalloc.sources.readers import clean_registry_columns

# Rejection reasons in order of precedence, mapped to the audit column that counts each one.
REJECTION_REASONS = {
    "header": "bad_header",
    "blank": "blank",
    "shape": "bad_shape",
    "number": "bad_number",
    "date": "bad_date",
}

# A field is either quoted or contains no quotes. Possessive quantifiers keep matching linear in line length.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_REQUIRED_COLUMNS = schemas.REGISTRY.names


def _fields(line_column: str) -> Column:
    """Split a line into unquoted fields, or null if it is malformed. Most lines have no quotes and skip the regex."""
    unquote_expr = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return expr(
        rf"""CASE WHEN NOT contains({line_column}, '"') THEN split({line_column}, ',')
                  WHEN {line_column} RLIKE r'{_LINE_PATTERN}'
                  THEN transform(regexp_extract_all({line_column} || ',', r'\G({_FIELD_PATTERN}),'), field -> {unquote_expr}) END"""
    )


def read_headers(lines: DataFrame) -> DataFrame:
    """Return the ``field_count`` and the index of each required column for every file with a valid header."""
    lowercase_name = (
        f"translate(name, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    is_valid_header = " AND ".join(
        f"cardinality(filter(names, name -> name = '{name}')) = 1"
        for name in _REQUIRED_COLUMNS
    )
    return (
        lines.where("line_no = 1")
        .withColumn("header", regexp_replace("line_text", "\\A\ufeff", ""))
        .withColumn("fields", _fields("header"))
        .withColumn("names", expr(f"transform(fields, name -> {lowercase_name})"))
        .where(is_valid_header)
        .selectExpr(
            "file_name",
            "cardinality(names) AS field_count",
            *(
                f"CAST(array_position(names, '{name}') - 1 AS INT) AS {name}_at"
                for name in _REQUIRED_COLUMNS
            ),
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return every line with its typed registry columns, ``header_ok``, and its rejection ``reason``, if any.

    Header lines are kept, so that files without data lines still appear in the result.
    """
    parsed_df = (
        skew_join(lines, pin(read_headers(lines)), ["file_name"], "left")
        .withColumn("fields", _fields("line_text"))
        .selectExpr(
            *schemas.REGISTRY_LINES.names,
            "field_count IS NOT NULL AS header_ok",
            "cardinality(fields) <=> field_count AS well_formed",
            *(f"get(fields, {name}_at) AS {name}" for name in _REQUIRED_COLUMNS),
        )
    )
    rejection_reason = (
        when(expr("NOT header_ok"), "header")
        .when(expr("line_text IS NULL OR line_text = ''"), "blank")
        .when(expr("NOT well_formed"), "shape")
        .when(
            is_not_missing("consumo_annuo")
            & ~col("consumo_annuo").rlike(_NUMBER_PATTERN),
            "number",
        )
    )
    typed_df = clean_registry_columns(
        parsed_df,
        *schemas.REGISTRY_LINES.names,
        "header_ok",
        rejection_reason.alias("reason"),
        is_not_missing("data_inizio").alias("has_from"),
        is_not_missing("data_fine").alias("has_to"),
    )
    invalid_date_reason = expr(
        "IF(has_from AND valid_from IS NULL OR has_to AND valid_to IS NULL, 'date', NULL)"
    )
    return typed_df.withColumn("reason", coalesce("reason", invalid_date_reason)).drop(
        "has_from", "has_to"
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header validity, accepted line count and rejected line counts by reason."""
    outcomes = validate_lines(lines).withColumn(
        "outcome", expr("IF(line_no = 1, NULL, coalesce(reason, 'accepted'))")
    )
    count_columns = {"accepted": "accepted", **REJECTION_REASONS}
    return outcomes.groupBy("file_name", "header_ok").agg(
        expr("count(outcome) AS data_lines"),
        *(
            expr(f"count_if(outcome = '{outcome}') AS {name}")
            for outcome, name in count_columns.items()
        ),
    )
