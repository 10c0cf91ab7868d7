"""Clean raw source columns and cast them to typed values.

Each function takes the name of a raw column. The rules are written as SQL strings because
every job builds dozens of them, and one parsed expression is far cheaper to construct
than a chain of calls into the JVM.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Strings that represent missing values in the source files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

POINT_ID_WIDTH = 14
VAT_ID_WIDTH = 11
# Sentinel id shared by all rows without a point code.
MISSING_POINT_ID = "0" * POINT_ID_WIDTH

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def _cast_to_string_sql(col_name: str) -> str:
    return f"CAST(`{col_name}` AS STRING)"


def is_not_missing(col_name: str) -> Column:
    """Return a predicate that excludes missing values and can be pushed down to the scan."""
    return expr(f"{_cast_to_string_sql(col_name)} NOT IN ({_MISSING_TOKENS_SQL})")


def code_as_text(col_name: str) -> Column:
    """Cast a column to string, replacing missing-value tokens with null and leaving other values unchanged."""
    return expr(
        f"IF({_cast_to_string_sql(col_name)} IN ({_MISSING_TOKENS_SQL}), NULL, {_cast_to_string_sql(col_name)})"
    )


def measure(col_name: str) -> Column:
    """Cast a column to double; NaN and non-numeric strings become null."""
    return expr(f"nanvl(try_cast(`{col_name}` AS DOUBLE), NULL)")


def normalise_zone_code(col_name: str) -> Column:
    """Extract the last two characters, which identify the zone; the feed uses inconsistent prefixes."""
    return expr(
        f"IF({_cast_to_string_sql(col_name)} IN ({_MISSING_TOKENS_SQL}), NULL, right({_cast_to_string_sql(col_name)}, 2))"
    )


def pad_identifier(col_name: str, width: int) -> Column:
    """Restore an id altered by spreadsheet formatting: strip a trailing '.0' and left-pad with zeros.

    Longer ids are never truncated, non-numeric strings are unchanged, and a missing id becomes all zeros.
    The first branch is a fast path that skips the regex for well-formed ids, which are the vast majority.
    """
    string_sql = _cast_to_string_sql(col_name)
    digits_sql = f"trim(LEADING '0' FROM substring_index({string_sql}, '.', 1))"
    return expr(rf"""coalesce(
            CASE WHEN length({string_sql}) = {width} AND NOT endswith({string_sql}, '.0') THEN {string_sql}
                 WHEN {string_sql} RLIKE r'\A[0-9]+(\.0)?\z' THEN lpad({digits_sql}, greatest(length({digits_sql}), {width}), '0')
                 WHEN {string_sql} NOT IN ({_MISSING_TOKENS_SQL}) THEN {string_sql}
            END,
            repeat('0', {width}))""")


def parse_date_columns(df: DataFrame, *date_cols: str) -> DataFrame:
    """Parse yyyyMMdd string columns, with or without hyphens, as dates; invalid values become null.

    This is the most expensive step of reading a table, so it uses integer arithmetic instead of a
    date pattern. A single-row generator acts as an optimization barrier, because Catalyst would
    inline a plain projection and repeat the parsing in every predicate that references the dates.
    """
    numeric_df = df.selectExpr(
        *(
            (
                f"{_date_number_sql(col_name)} AS {col_name}"
                if col_name in date_cols
                else col_name
            )
            for col_name in df.columns
        )
    )
    dates_sql = ", ".join(
        f"{_number_to_date_sql(col_name)} AS {col_name}" for col_name in date_cols
    )
    other_cols = (col_name for col_name in df.columns if col_name not in date_cols)
    return numeric_df.selectExpr(
        *other_cols, f"inline(array(struct({dates_sql})))"
    ).selectExpr(*df.columns)


def _date_number_sql(col_name: str) -> str:
    """Build SQL that parses exactly eight digits, ignoring hyphens, as an integer.

    Years from 1000 onward skip the regex, since an eight-byte value that large can only contain digits.
    """
    digits_sql = f"replace({_cast_to_string_sql(col_name)}, '-', '')"
    number_sql = f"try_cast({digits_sql} AS INT)"
    return f"IF(octet_length({digits_sql}) = 8 AND ({number_sql} >= 10000000 OR {digits_sql} RLIKE '[0-9]{{8}}'), {number_sql}, NULL)"


def _number_to_date_sql(number_sql: str) -> str:
    """Build SQL that converts a yyyyMMdd integer to a date.

    Invalid dates get a null year so that ``make_date`` returns null instead of failing.
    """
    year = f"int({number_sql} DIV 10000)"
    month = f"int({number_sql} DIV 100 % 100)"
    day = f"{number_sql} % 100"
    is_leap_year = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    days_in_month = f"CASE WHEN {month} = 2 THEN IF({is_leap_year}, 29, 28) WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    is_valid = f"{year} >= 1 AND {month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {day} <= {days_in_month}"
    return f"make_date(IF({is_valid}, {year}, NULL), {month}, {day})"


def may_be_on_or_after(col_name: str, start_date: date) -> Column:
    """Return a scan-level prefilter on raw date strings that never rejects a date on or after ``start_date``."""
    return expr(
        f"{_cast_to_string_sql(col_name)} >= '{_format_compact_date(start_date)}' OR contains({_cast_to_string_sql(col_name)}, '-')"
    )


def may_be_on_or_before(col_name: str, end_date: date) -> Column:
    """Return a scan-level prefilter on raw date strings that never rejects a date on or before ``end_date``.

    A hyphen sorts before '.' and every digit, so hyphenated dates in range also stay below the upper bound.
    """
    return expr(
        f"{_cast_to_string_sql(col_name)} < '{_format_compact_date(end_date)}.'"
    )


def _format_compact_date(day: date) -> str:
    return day.isoformat().replace("-", "")
