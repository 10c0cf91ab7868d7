"""Allocate annual volumes to days.

For a registry row and a day on which it is valid::

    k = c_wkr * wkr + c_const        smc = k * annual_volume / 100

The point-day table is dozens of times larger than the registry, and most outputs only aggregate
it. The formula is linear in the annual volume, so :class:`Allocation` exposes the same
measures at three grains, and each job uses the coarsest one that meets its needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when, zeroifnull

from gasalloc.execution import (
    CheckpointedTable,
    sort_for_compression,
    checkpoint,
    pin,
    replicate_rows,
    spread,
    repartition_by_keys,
    repartition_sorted,
)
from gasalloc.functions.codes import treatment_bucket
from gasalloc.functions.days import day_count
from gasalloc.functions.volumes import (
    NEUTRAL_FACTOR,
    daily_share,
    daily_volume,
    is_finite,
)
from gasalloc.operators.basis import (
    MAX_INLINE_TIES,
    NO_WEATHER,
    AllocationBasis,
    mean_factors,
)
from gasalloc.operators.intervals import clip_to_window, split_by_month
from gasalloc.operators.registry import attach_zone
from gasalloc.operators.skew import skew_join
from gasalloc.operators.weather import ZONE_DAY_KEY
from gasalloc.periods import Period

DETAIL_COLUMNS = (
    "company",
    "vat_id",
    "treatment",
    "usage_type",
    "profile",
    "zone",
    "station",
    "point_id",
    "gas_day",
    "wkr",
    "smc",
    "annual_volume",
)
DETAIL_SEGMENT = ("month", "company", "bucket")


def expand_by_profile(
    points: DataFrame,
    profiles: CheckpointedTable,
    join_keys: Sequence[str] = ("profile",),
) -> DataFrame:
    """Join each row to every day of its profile, dropping rows with an unknown profile."""
    days = profiles.for_join().withColumn("month", expr("replace(year_month, '-', '')"))
    return points.join(days, list(join_keys))


def expand_valid_days(
    points: DataFrame,
    profiles: CheckpointedTable,
    join_keys: Sequence[str] = ("profile",),
) -> DataFrame:
    """Join each row to the days of its profile within its validity interval."""
    return expand_by_profile(points, profiles, join_keys).where(
        "valid_from <= gas_day AND gas_day <= valid_to"
    )


def attach_weather(days: DataFrame, factors: DataFrame) -> DataFrame:
    """Left-join the factors and their counts by zone and day; ``wkr`` is null for zones missing from the feed."""
    return days.join(factors, ZONE_DAY_KEY, "left").fillna({"factor_rows": 1})


def explode_tied_factors(days: DataFrame, basis: AllocationBasis) -> DataFrame:
    """Explode each row into one row per tied factor, distributing high-fan-out rows across tasks."""

    def explode_inline(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "explode(sequence(1, factor_rows)) AS tie").drop(
            "factor_rows", "tie"
        )

    if basis.ties.most <= MAX_INLINE_TIES:
        return explode_inline(days)
    is_low_fanout = col("factor_rows") <= MAX_INLINE_TIES
    return explode_inline(days.where(is_low_fanout)).unionByName(
        replicate_rows(checkpoint(days.where(~is_low_fanout)), "factor_rows")
    )


def attach_observatory_weather(
    days: DataFrame, weather: CheckpointedTable
) -> DataFrame:
    """Add the observatory's factor for the day, defaulting to the neutral factor."""
    return days.join(weather.for_join(), ["observatory", "gas_day"], "left").fillna(
        {"wkr": NEUTRAL_FACTOR}
    )


def with_volumes(days: DataFrame) -> DataFrame:
    """Add the day's share and volume, with and without the weather correction."""
    share = daily_share(col("wkr"))
    neutral_share = daily_share(NEUTRAL_FACTOR)
    return days.withColumns(
        {
            "k": share,
            "k_no_wkr": neutral_share,
            "smc": daily_volume(share),
            "smc_no_wkr": daily_volume(neutral_share),
        }
    )


def pool(points: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Aggregate rows or existing pools by ``keys`` and validity interval; ``point_rows`` counts the source rows."""
    row_count = expr(
        "sum(point_rows)" if "point_rows" in points.columns else "count(*)"
    ).alias("point_rows")
    volume = expr("sum(annual_volume) AS annual_volume")
    return points.groupBy(*keys, "valid_from", "valid_to").agg(
        row_count, volume, *extra_aggs
    )


def _sort_pools_by_similarity(pools: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort pools within each partition so that ``keys`` with identical daily sums are adjacent.

    The summed shares depend only on the profile, the zone and the number of points.
    Pools with the same key keep their order, since reordering would change the floating-point rounding of their sums.
    """
    valid_days = day_count("valid_from", "valid_to")
    key_window = Window.partitionBy(*keys)
    key_totals = {
        f"key_{name}": F.sum(valid_days * col(name)).over(key_window)
        for name in ("point_rows", "annual_volume")
    }
    return sort_for_compression(
        pools.withColumns(key_totals), "profile", "zone", *key_totals, *keys
    ).drop(*key_totals)


def counted_days(points: DataFrame, basis: AllocationBasis) -> DataFrame:
    """Expand rows to point-days without repartitioning. Each represents ``factor_rows`` identical rows."""
    return _allocate_zoned_days(attach_zone(points, basis.zones), basis)


def _allocate_zoned_days(zoned_points: DataFrame, basis: AllocationBasis) -> DataFrame:
    return with_volumes(
        attach_weather(
            expand_valid_days(zoned_points, basis.profiles), basis.factors.for_join()
        )
    )


def volume_for_factor(wkr: str | float, factor_rows: str | int = 1) -> Column:
    """Compute the volume of an :meth:`Allocation.loads` row for ``factor_rows`` factors with mean ``wkr``."""
    return expr(f"(weather_load * {wkr} + constant_load) * load_scale * {factor_rows}")


def with_treatment_bucket(df: DataFrame) -> DataFrame:
    """Add the ``bucket`` column that routes each row to a detail file."""
    return df.withColumn("bucket", treatment_bucket())


def allocation_detail(days: DataFrame) -> DataFrame:
    """Select the output columns of the point-day rows."""
    return with_treatment_bucket(days).selectExpr(*DETAIL_COLUMNS, "bucket", "month")


@dataclass(frozen=True)
class Allocation:
    """Registry rows and the reference data used to allocate them.

    Duplicate rows in any input, overlapping intervals and tied factors all fan out into additional rows.
    """

    points: DataFrame
    basis: AllocationBasis

    @property
    def window(self) -> Period:
        return self.basis.window

    def of(self, points: DataFrame) -> Allocation:
        """Return a copy with the registry rows replaced by ``points``."""
        return replace(self, points=points)

    def where(self, condition: Column | str) -> Allocation:
        """Return a copy with the registry rows filtered by ``condition``."""
        return self.of(self.points.where(condition))

    def during(self, period: Period) -> Allocation:
        """Return a copy restricted to ``period`` within the window."""
        return self.of(clip_to_window(self.points, period))

    def on_basis(self, **tables: CheckpointedTable) -> Allocation:
        """Return a copy with the ``zones``, ``profiles`` or ``factors`` tables replaced."""
        return replace(self, basis=replace(self.basis, **tables))

    def zoned_points(self) -> DataFrame:
        """Return the registry rows clipped to the window, with their ``zone`` and ``rate_zone``."""
        return self.basis.attach_rate_zone(
            attach_zone(clip_to_window(self.points, self.window), self.basis.zones)
        )

    def counted_days(self) -> DataFrame:
        """Return the rows of :meth:`days` with tied-factor duplicates collapsed into a ``factor_rows`` count."""
        return counted_days(
            self._spread(clip_to_window(self.points, self.window)), self.basis
        )

    def _yields(self) -> tuple[Column, float]:
        """Return the estimated point-day fan-out per registry row and its maximum."""
        typical_ties = self.basis.ties.usual
        return (
            day_count("valid_from", "valid_to") * typical_ties,
            self.window.days * typical_ties,
        )

    def _spread(self, points: DataFrame) -> DataFrame:
        return spread(points, *self._yields())

    def expected_rows(self) -> int:
        """Estimate the row count of :meth:`days` without generating the rows."""
        valid_days = zeroifnull(F.sum(day_count("valid_from", "valid_to")))
        return round(
            clip_to_window(self.points, self.window).agg(valid_days).first()[0]
            * self.basis.ties.usual
        )

    def days(self) -> DataFrame:
        """Return one row per registry row and valid day."""
        return explode_tied_factors(self.counted_days(), self.basis)

    def days_for_files(self) -> DataFrame:
        """Return the rows of :meth:`days`, sorted for compression.

        Daily volumes account for most of the compressed file size. Points with the same profile, zone and annual
        volume have identical daily volumes, which are stored only once when the rows are adjacent.
        """
        points = attach_zone(clip_to_window(self.points, self.window), self.basis.zones)
        points = repartition_sorted(
            points, ["profile", "zone", "annual_volume"], *self._yields()
        )
        return explode_tied_factors(
            _allocate_zoned_days(points, self.basis), self.basis
        )

    def anomalous_days(self) -> DataFrame:
        """Return the rows of :meth:`days` with a null volume, without generating the other rows.

        A row with no annual volume or weather data is anomalous on all its days.
        Any other row is anomalous only on days when its profile is missing a coefficient.
        """
        join_keys = ["profile", "always_fails"]
        failure_flags = expr(
            "explode(IF(c_wkr + c_const IS NULL, array(true, false), array(true)))"
        )
        failing_days = pin(
            self.basis.profiles.rows.withColumn("always_fails", failure_flags)
        )
        points = self.zoned_points().withColumn(
            "always_fails", expr(f"annual_volume IS NULL OR rate_zone = '{NO_WEATHER}'")
        )
        affected = self._spread(
            points.join(
                failing_days.for_join(lambda df: df.select(*join_keys).distinct()),
                join_keys,
            )
        )
        days = attach_weather(
            expand_valid_days(affected, failing_days, join_keys),
            self.basis.factors.for_join(),
        )
        return explode_tied_factors(with_volumes(days), self.basis)

    def _pooled_days(self, *group_cols: str, for_files: bool = False) -> DataFrame:
        """Pre-aggregate registry rows into pools and expand them to days, before applying weather factors.

        Rows with the same ``group_cols``, zone, profile and validity interval form one pool of
        ``point_rows`` rows. The number of pools is bounded by those dimensions and does not grow
        with the registry. Pools that differ only in their validity interval are expanded in the same
        partition, so an aggregation that keeps the other dimensions never shuffles daily rows.
        """
        points = clip_to_window(self.points, self.window)
        by_station = "station" in group_cols
        keys = list(
            dict.fromkeys([*group_cols, "station" if by_station else "zone", "profile"])
        )
        pools = pool(
            points if by_station else attach_zone(points, self.basis.zones), keys
        )
        pools = repartition_by_keys(pools, keys, self.window.days)
        zoned_pools = attach_zone(pools, self.basis.zones) if by_station else pools
        return expand_valid_days(
            _sort_pools_by_similarity(zoned_pools, keys) if for_files else zoned_pools,
            self.basis.profiles,
        )

    def pooled(
        self, *group_cols: str, per_factor: bool = False, for_files: bool = False
    ) -> DataFrame:
        """Return pre-aggregated daily rows, each summing the measures of ``row_count`` rows of :meth:`days`.

        Summing any measure by ``group_cols``, zone, profile or day gives the same result as
        summing :meth:`days`. ``wkr`` is the mean of tied factors unless ``per_factor`` is set.
        ``for_files`` sorts the rows so that their sums compress well.
        """
        factors = self.basis.factors.for_join(None if per_factor else mean_factors)
        days = attach_weather(
            self._pooled_days(*group_cols, for_files=for_files), factors
        )
        coefficient_totals = {
            name: expr(f"{name} * point_rows * factor_rows")
            for name in ("k", "k_no_wkr", "c_const", "c_wkr")
        }
        volume_totals = {
            name: expr(f"{name} * factor_rows")
            for name in ("smc", "smc_no_wkr", "annual_volume")
        }
        return with_volumes(days).withColumns(
            {
                **coefficient_totals,
                **volume_totals,
                "row_count": expr("point_rows * factor_rows"),
            }
        )

    def loads(self, *group_cols: str) -> DataFrame:
        """Express volume as a function of the factor per ``group_cols``, zone and day; see :func:`volume_for_factor`.

        One registry scan can then serve any number of weather scenarios. Both loads are null if no row
        has a volume and both coefficients; ``row_count`` counts all rows. An infinite volume cannot be
        premultiplied, so it gets a separate row with its shares as the loads and the volume as ``load_scale``.
        """
        has_coefficients = expr("c_wkr IS NOT NULL AND c_const IS NOT NULL")
        is_infinite = ~is_finite("annual_volume")
        scaling_cols = {
            "load_scale": when(is_infinite, col("annual_volume")).otherwise(1.0),
            "shares": when(is_infinite, struct("c_wkr", "c_const")),
            "annual_volume": when(is_infinite, 1.0).otherwise(col("annual_volume")),
        }
        return (
            self._pooled_days(*group_cols)
            .withColumns(scaling_cols)
            .groupBy(*group_cols, *ZONE_DAY_KEY, "load_scale", "shares")
            .agg(
                F.sum(when(has_coefficients, daily_volume(col("c_wkr")))).alias(
                    "weather_load"
                ),
                F.sum(when(has_coefficients, daily_volume(col("c_const")))).alias(
                    "constant_load"
                ),
                F.sum("point_rows").alias("row_count"),
            )
            .drop("shares")
        )

    def months(self) -> DataFrame:
        """Sum each registry row's allocation by ``month``, for point-level outputs.

        Each row needs one rate lookup per month. An interval strictly inside a single month
        produces one row per day instead, so aggregate the result before counting its rows.

        ``row_count`` counts the rows of :meth:`days`, ``null_wkr_rows`` those without a factor,
        ``priced_rows`` those with a volume and ``anomaly_rows`` those without one. ``smc`` and ``smc_no_wkr``
        are summed over the rows with a volume. ``days`` and ``anomalous_days`` are day bitmasks.
        """
        points = self.zoned_points()
        month_segments = split_by_month(points, self.window.months()).selectExpr(
            *points.columns,
            "month",
            "piece_from = month_from AS from_start",
            "piece_to = month_to AS to_end",
            """explode(CASE WHEN piece_from = month_from THEN array(piece_to)
                            WHEN piece_to = month_to THEN array(piece_from)
                            ELSE sequence(piece_from, piece_to) END) AS anchor""",
        )
        with_rates = skew_join(
            month_segments, self.basis.rate_table, ["profile", "rate_zone", "anchor"]
        ).withColumn(
            "rate",
            expr(
                "CASE WHEN from_start THEN up_to WHEN to_end THEN onward ELSE on_day END"
            ),
        )
        priced_rows_sql = "IF(annual_volume IS NULL, 0, rate.priced_rows)"
        return with_rates.where("rate.row_count > 0").select(
            *points.columns,
            "month",
            "rate.row_count",
            expr(f"IF(rate_zone = '{NO_WEATHER}', rate.row_count, 0) AS null_wkr_rows"),
            expr(f"{priced_rows_sql} AS priced_rows"),
            expr(f"rate.row_count - {priced_rows_sql} AS anomaly_rows"),
            daily_volume(col("rate.k")).alias("smc"),
            daily_volume(col("rate.k_no_wkr")).alias("smc_no_wkr"),
            "rate.days",
            expr(
                "IF(annual_volume IS NULL, rate.days, rate.anomalous_days) AS anomalous_days"
            ),
        )
