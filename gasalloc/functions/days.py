"""Date formatting helpers and bitmasks that represent sets of days within a month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def day_label(date_col: str = "gas_day") -> Column:
    """Format a date as yyyyMMdd."""
    return expr(f"replace(CAST(`{date_col}` AS STRING), '-', '')")


def month_label(date_col: str = "gas_day") -> Column:
    """Format a date as yyyyMM, as used in directory names."""
    return expr(
        f"lpad(CAST(year(`{date_col}`) * 100 + month(`{date_col}`) AS STRING), 6, '0')"
    )


def year_month_label(date_col: str = "gas_day") -> Column:
    """Format a date as yyyy-MM, as used in the published aggregates."""
    return expr(f"substr(CAST(`{date_col}` AS STRING), 1, 7)")


def day_count(start_col: str, end_col: str) -> Column:
    """Count the days from ``start_col`` to ``end_col``, inclusive."""
    return expr(f"datediff(`{end_col}`, `{start_col}`) + 1")


def day_mask(start_col: str, end_col: str) -> Column:
    """Encode an inclusive date range within one month as a bitmask, where bit n represents day n.

    Use ``bit_or`` to union masks in a map-side aggregation and ``bit_count`` to count their days.
    """
    return expr(f"shiftleft(2L, day(`{end_col}`)) - shiftleft(1L, day(`{start_col}`))")


def first_day_in(mask_col: str, month_col: str = "month") -> Column:
    """Return the earliest date in a non-empty bitmask, given its yyyyMM month."""
    return _highest_bit_to_date(f"`{mask_col}` & -`{mask_col}`", month_col)


def last_day_in(mask_col: str, month_col: str = "month") -> Column:
    """Return the latest date in a non-empty bitmask, given its yyyyMM month."""
    return _highest_bit_to_date(f"`{mask_col}`", month_col)


def _highest_bit_to_date(mask_sql: str, month_col: str) -> Column:
    year_month_sql = f"CAST(`{month_col}` AS INT)"
    return expr(
        f"make_date({year_month_sql} DIV 100, {year_month_sql} % 100, length(bin({mask_sql})) - 1)"
    )
