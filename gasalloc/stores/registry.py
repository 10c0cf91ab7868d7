"""Storage for the delivery point registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasalloc.execution import run_concurrently
from gasalloc.filesystem import join_path
from gasalloc.operators import corrections
from gasalloc.sources.readers import REGISTRY_COLUMNS
from gasalloc.sources.tables import KeyedTable, VersionedTable


class RegistryStore:
    """Stores the registry and merges correction messages into it.

    The delivered registry is written once. A merge writes only the new states of the affected keys, which
    are applied to the registry at read time. Each state records its source message, so out-of-order and
    duplicate messages are safe. A merge is not visible to readers until it is committed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._delivered = VersionedTable(spark, join_path(folder, "delivered"))
        self._states = KeyedTable(
            spark, join_path(folder, "corrected"), corrections.latest_states
        )
        self._quarantine = KeyedTable(
            spark, join_path(folder, "quarantine"), lambda df: df.distinct()
        )

    def initialise(self, points: DataFrame) -> None:
        """Write the uncorrected registry, unless the store is already initialised."""
        self._delivered.commit(points.select(*REGISTRY_COLUMNS), 0)

    def _require_registry(self) -> None:
        if not self._delivered.is_committed(0):
            raise ValueError(
                f"the registry store must be initialised first, but {self._delivered.path} is empty"
            )

    def merge(self, messages: DataFrame) -> None:
        self._require_registry()
        run_concurrently(
            self._spark,
            lambda: self._states.upsert(
                corrections.latest_states(corrections.messages_to_states(messages))
            ),
            lambda: self._quarantine.upsert(
                corrections.get_rejected_messages(messages)
            ),
        )

    def read(self) -> DataFrame:
        self._require_registry()
        points = self._delivered.read()
        states = self._states.read()
        return points if states is None else corrections.upsert_states(points, states)

    def quarantined(self) -> DataFrame | None:
        """Return the rejected messages, each with its ``rejection`` reason."""
        return self._quarantine.read()
