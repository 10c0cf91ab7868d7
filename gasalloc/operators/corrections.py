"""Apply correction messages to the point registry.

Messages match registry rows on ``point_id`` and ``valid_from``. For each key, the message with the
latest ``changed_at`` is applied, with ties broken by the highest ``update_id``; arrival order is
ignored. An upsert replaces all rows for the key, and a delete removes them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from gasalloc.execution import pin
from gasalloc.operators.segments import union_segments
from gasalloc.operators.sequences import with_lead_and_position
from gasalloc.operators.skew import skew_join
from gasalloc.sources.readers import POINT_ATTRIBUTES, REGISTRY_COLUMNS

KEY = ["point_id", "valid_from"]
_ORDER = ("changed_at", "update_id")
_VALUES = (*POINT_ATTRIBUTES, "valid_to")
STATE_COLUMNS = (*REGISTRY_COLUMNS, "update_id", "changed_at", "deleted")


def accepted(messages: DataFrame) -> DataFrame:
    """Return the upserts and deletes that have a ``point_id`` and a ``valid_from``."""
    return messages.where("rejection IS NULL")


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that cannot be applied."""
    return messages.where("rejection IS NOT NULL")


def messages_to_states(messages: DataFrame) -> DataFrame:
    """Convert accepted messages to state rows. Deletes become tombstones so they supersede older messages."""
    columns = (
        f"IF(action = 'D', NULL, {name}) AS {name}" if name in _VALUES else name
        for name in REGISTRY_COLUMNS
    )
    return accepted(messages).selectExpr(
        *columns, "update_id", "changed_at", "action = 'D' AS deleted"
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per key, using map-side partial aggregation. Safe to reapply to its own output."""
    latest = states.groupBy(*KEY).agg(
        F.max(struct(*_ORDER, "deleted", *_VALUES)).alias("latest")
    )
    return latest.selectExpr(
        *(name if name in KEY else f"latest.{name}" for name in STATE_COLUMNS)
    )


def upsert_states(points: DataFrame, states: DataFrame) -> DataFrame:
    """Upsert ``states`` into the registry and remove deleted keys. Expects one state per key."""
    updates = pin(states)
    update_keys = replace(updates, rows=updates.rows.select(*KEY))
    parts = skew_join(points, update_keys, KEY, "left_anti"), updates.rows.where(
        "NOT deleted"
    )
    return union_segments(*(part.select(*REGISTRY_COLUMNS) for part in parts))


def apply_corrections(points: DataFrame, messages: DataFrame) -> DataFrame:
    """Apply the latest accepted message for each key to the registry."""
    return upsert_states(points, latest_states(messages_to_states(messages)))


def update_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per accepted upsert, with its version and the period it was current."""
    sequenced = with_lead_and_position(
        accepted(messages).drop("received_at", "rejection"),
        KEY,
        _ORDER,
        collapse=lambda df: df.distinct(),
        peek=("changed_at", "action"),
        counted="action = 'U'",
    )
    return sequenced.where("action = 'U'").selectExpr(
        "update_id",
        *REGISTRY_COLUMNS,
        "CAST(position AS INT) AS version",
        "changed_at AS known_from",
        "following.changed_at AS known_to",
        "following.action AS ended_by",
    )
