"""Streaming jobs for registry correction messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gasalloc.execution import run_concurrently, prepare_lookup
from gasalloc.filesystem import join_path
from gasalloc.functions.volumes import total
from gasalloc.operators.corrections import (
    accepted,
    messages_to_states,
    latest_states,
    get_rejected_messages,
)
from gasalloc.operators.intervals import merge_intervals
from gasalloc.operators.registry import physical_stations
from gasalloc.operators.segments import union_segments
from gasalloc.sources import schemas
from gasalloc.sources.readers import read_updates
from gasalloc.sources.tables import KeyedTable, VersionedTable
from gasalloc.streaming.job import StreamJob

# A message counts as late if it is received more than this many hours after the change.
LATE_AFTER_HOURS = 24
# A gap longer than this between a point's messages starts a new burst.
BURST_GAP_MINUTES = 30


class DeduplicatedUpdateLog:
    """A table that stores each ``update_id`` once, no matter how late a duplicate arrives.

    Streaming deduplication would keep every id in executor state indefinitely and shuffle all
    duplicates of a message to one task. Here duplicates are removed map-side, and since they share
    the same ``changed_at``, only stored rows within the batch's ``changed_at`` range are checked.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, sort_by=["changed_at"])

    def admit(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate messages within and across batches, then store and return the new ones."""
        new_messages = messages.distinct()
        existing = self._table.read()
        if existing is not None:
            # Collect the bounds as strings so that Python does not shift them by the local time zone.
            bounds = messages.selectExpr(
                "string(min(changed_at))", "string(max(changed_at))"
            ).first()
            min_ts, max_ts = (lit(bound).cast("timestamp_ntz") for bound in bounds)
            existing_in_range = existing.where(col("changed_at") >= min_ts).where(
                col("changed_at") <= max_ts
            )
            new_messages = new_messages.join(
                existing_in_range, "update_id", "left_anti"
            ).select(*messages.columns)
        return self._table.upsert(new_messages, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class _CorrectionJob(StreamJob):
    schema = schemas.UPDATES

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return read_updates(raw_df)


class RegistryState(_CorrectionJob):
    """Maintains the latest state of every corrected registry row and quarantines invalid messages."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.states = KeyedTable(spark, join_path(folder, "states"), latest_states)
        self.quarantine = KeyedTable(
            spark, join_path(folder, "rejected_messages"), lambda df: df.distinct()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.states.upsert(
                latest_states(messages_to_states(batch_df)), batch_id
            ),
            lambda: self.quarantine.upsert(get_rejected_messages(batch_df), batch_id),
        )

    def result(self) -> DataFrame:
        return self.states.read()


class HourlyCounts(_CorrectionJob):
    """Counts distinct messages per hour of ``changed_at``: total, upserts, deletes, rejected and late."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.arrivals = DeduplicatedUpdateLog(spark, join_path(folder, "messages"))
        self.counts = VersionedTable(spark, join_path(folder, "counts"))

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return read_updates(raw_df).selectExpr(
            "update_id",
            "changed_at",
            "IF(rejection IS NULL, action, 'rejected') AS outcome",
            f"received_at > changed_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS late",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = self.arrivals.admit(batch_df, batch_id).selectExpr(
            # date_trunc would convert via the session time zone and shift timestamps in the daylight saving gap.
            "timestampadd(HOUR, hour(changed_at), CAST(date(changed_at) AS TIMESTAMP_NTZ)) AS hour_start",
            "1L AS messages",
            "bigint(outcome = 'U') AS upserts",
            "bigint(outcome = 'D') AS deletes",
            "bigint(outcome = 'rejected') AS rejected",
            "bigint(late) AS late",
        )
        counts = union_segments(self.counts.read(before=batch_id), increments)
        self.counts.commit(
            counts.groupBy("hour_start").agg(*map(total, increments.columns[1:])),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class UpdateAlerts(_CorrectionJob):
    """Emits one alert for each upsert that would leave its point unallocated or anomalous."""

    def __init__(
        self, spark: SparkSession, folder: str, stations: DataFrame, profiles: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.zoned_stations, self.known_profiles = run_concurrently(
            spark,
            lambda: prepare_lookup(
                physical_stations(stations)
                .dropna()
                .selectExpr("station", "true AS zoned")
                .distinct()
            ),
            lambda: prepare_lookup(
                profiles.selectExpr("profile", "true AS known").distinct()
            ),
        )
        self.alerts = DeduplicatedUpdateLog(spark, join_path(folder, "alerts"))

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        problem_expr = """CASE WHEN (valid_from <= valid_to) IS NOT TRUE THEN 'validity'
                          WHEN known IS NULL THEN 'profile'
                          WHEN zoned IS NULL THEN 'station'
                          WHEN annual_volume IS NULL THEN 'volume' END AS problem"""
        return (
            accepted(read_updates(raw_df))
            .where("action = 'U'")
            .join(self.known_profiles, "profile", "left")
            .join(self.zoned_stations, "station", "left")
            .selectExpr("update_id", "changed_at", "point_id", "vat_id", problem_expr)
            .where("problem IS NOT NULL")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.admit(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class CorrectionBursts(_CorrectionJob):
    """Sessionises each point's messages into bursts. Bursts are intervals, so a late message can merge two."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.arrivals = DeduplicatedUpdateLog(spark, join_path(folder, "messages"))
        self.bursts = KeyedTable(spark, join_path(folder, "bursts"), _merge_bursts)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return accepted(read_updates(raw_df)).select(
            "update_id", "changed_at", "point_id", "valid_from"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Messages in the same gap-sized time bucket always share a burst, so they can be pre-aggregated map-side.
        bucket = expr(
            f"(hour(changed_at) * 60 + minute(changed_at)) DIV {BURST_GAP_MINUTES} AS slot"
        )
        partial_bursts = (
            self.arrivals.admit(batch_df, batch_id)
            .groupBy("point_id", expr("date(changed_at) AS day"), bucket)
            .agg(
                F.min("changed_at").alias("burst_start"),
                F.max("changed_at").alias("burst_end"),
                expr("count(*) AS messages"),
                F.min("valid_from").alias("reallocate_from"),
            )
        )
        self.bursts.upsert(_merge_bursts(partial_bursts), batch_id)

    def result(self) -> DataFrame:
        return self.bursts.read()


def _merge_bursts(bursts: DataFrame) -> DataFrame:
    aggregations = {"messages": F.sum, "reallocate_from": F.min}
    max_gap = f"INTERVAL {BURST_GAP_MINUTES} MINUTES"
    return merge_intervals(
        bursts, ["point_id"], "burst_start", "burst_end", aggregations, max_gap
    )
