"""Streaming jobs for weather publications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from gasalloc.execution import checkpoint, prepare_lookup, replicate_rows
from gasalloc.filesystem import join_path
from gasalloc.functions.volumes import NEUTRAL_FACTOR
from gasalloc.modes import BEST
from gasalloc.operators.allocation import Allocation, volume_for_factor
from gasalloc.operators.basis import mean_factors
from gasalloc.operators.segments import union_segments
from gasalloc.operators.weather import (
    ZONE_DAY_KEY,
    with_factor_row_count,
    daily_factor_counts,
    forecast_and_final,
)
from gasalloc.periods import Period
from gasalloc.sources import schemas
from gasalloc.sources.readers import read_weather_feed
from gasalloc.sources.tables import (
    KeyedTable,
    VersionedTable,
    record_or_validate_settings,
)
from gasalloc.streaming.job import StreamJob, latest_batch_per_key


class DailyFactors(StreamJob):
    """Maintains the dense table of daily factors.

    The table records the series and timestamp selected for each day, so a batch is resolved
    against that table alone, without rereading earlier publications.
    """

    schema = schemas.WEATHER_FEED

    def __init__(
        self, spark: SparkSession, folder: str, window: Period, mode: str = BEST
    ) -> None:
        super().__init__(spark, folder)
        record_or_validate_settings(spark, folder, f"{window} in mode {mode}")
        self.window = window
        self.mode = mode
        self.factors = VersionedTable(spark, join_path(folder, "factors"))

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return with_factor_row_count(
            read_weather_feed(raw_df, self.window).drop("kind", "slot")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = union_segments(self.factors.read(before=batch_id), batch_df)
        self.factors.commit(
            daily_factor_counts(candidates, self.window, self.mode), batch_id
        )

    def result(self) -> DataFrame:
        return replicate_rows(
            self.factors.read().select(*ZONE_DAY_KEY, "wkr", "factor_rows"),
            "factor_rows",
        )


class ZoneVolumes(DailyFactors):
    """Maintains each zone's daily volume for a static registry.

    The registry is aggregated once to a load per zone and day. Each batch then recomputes only
    the zone-days whose factor changed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, allocation: Allocation, mode: str = BEST
    ) -> None:
        super().__init__(spark, folder, allocation.window, mode)
        self.loads = prepare_lookup(allocation.loads())
        self.volumes = KeyedTable(
            spark,
            join_path(folder, "volumes"),
            lambda df: latest_batch_per_key(df, ZONE_DAY_KEY),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        changed_factors = self.factors.read()
        previous_factors = self.factors.read(before=batch_id)
        if previous_factors is not None:
            changed_factors = changed_factors.join(
                changed_factors.subtract(previous_factors), ZONE_DAY_KEY, "left_semi"
            )
        updated_volumes = (
            mean_factors(changed_factors)
            .join(self.loads, ZONE_DAY_KEY)
            .groupBy(*ZONE_DAY_KEY)
            .agg(
                zeroifnull(F.sum(volume_for_factor("wkr", "factor_rows"))).alias("smc"),
                zeroifnull(
                    F.sum(volume_for_factor(NEUTRAL_FACTOR, "factor_rows"))
                ).alias("smc_no_wkr"),
                expr("sum(row_count * factor_rows) AS row_count"),
                expr(f"{batch_id}L AS batch_id"),
            )
        )
        self.volumes.upsert(updated_volumes, batch_id)

    def result(self) -> DataFrame:
        return self.volumes.read().drop("batch_id")


class ForecastDeviations(StreamJob):
    """Tracks the zone-days whose final factor deviates from the forecast by more than ``tolerance``.

    Spark's state store holds each zone-day's current forecast and final values, and each batch emits
    the rows it updated. A zone-day is removed when a revision brings it back within the tolerance.
    """

    schema = schemas.WEATHER_FEED
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, tolerance: float = 0.05
    ) -> None:
        super().__init__(spark, folder)
        record_or_validate_settings(spark, folder, f"a tolerance of {tolerance}")
        self.deviations = KeyedTable(
            spark,
            join_path(folder, "deviations"),
            lambda df: latest_batch_per_key(df, ZONE_DAY_KEY).where(
                F.abs("deviation") > tolerance
            ),
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        factors = forecast_and_final(read_weather_feed(raw_df))
        return factors.withColumn(
            "deviation", expr("round(final_wkr - forecast_wkr, 6)")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits its state only if the batch is computed, so materialise it even if it is already stored.
        self.deviations.upsert(
            checkpoint(batch_df).selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self.deviations.read().drop("batch_id")
