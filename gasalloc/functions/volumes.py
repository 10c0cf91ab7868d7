"""Column expressions for the allocation formula and volume aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Weather factor for a normal day, used as the default when none was published.
NEUTRAL_FACTOR = 1.0
# Volumes are compared and settled to the nearest litre.
VOLUME_DECIMALS = 3


def daily_share(weather_factor: Column | float) -> Column:
    """Compute a day's percentage of the annual volume from its ``c_wkr`` and ``c_const`` coefficients."""
    return col("c_wkr") * weather_factor + col("c_const")


def daily_volume(share_pct: Column, annual_volume_col: str = "annual_volume") -> Column:
    """Convert a percentage of the annual volume to standard cubic metres; return null if either input is null."""
    return share_pct * col(annual_volume_col) / 100


def total(name: str) -> Column:
    """Sum a column, preserving its name and returning 0 for empty or all-null input."""
    return expr(f"coalesce(sum(`{name}`), 0) AS `{name}`")


def settled(volume: Column) -> Column:
    """Round a volume to settlement precision to remove floating-point noise caused by summation order."""
    return F.round(volume, VOLUME_DECIMALS)


def is_finite(name: str) -> Column:
    return expr(f"abs(`{name}`) < CAST('Infinity' AS DOUBLE)")


def is_usable_volume(name: str = "annual_volume") -> Column:
    """Return whether a volume is positive and finite, as required for statistics and models."""
    return expr(f"`{name}` > 0 AND `{name}` < CAST('Infinity' AS DOUBLE)")
