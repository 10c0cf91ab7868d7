"""Storage for monthly seller volumes and the adjustments caused by corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, zeroifnull

from gasalloc.filesystem import join_path
from gasalloc.functions.volumes import settled, total
from gasalloc.operators.allocation import Allocation
from gasalloc.sources.tables import VersionedTable, record_or_validate_settings

_KEY = ("vat_id", "month")


class SettlementStore:
    """Stores the initially settled volume and the current volume per seller and month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._volumes = VersionedTable(spark, join_path(folder, "seller_volumes"))

    def _seller_volumes(self, allocation: Allocation) -> DataFrame:
        record_or_validate_settings(
            self._volumes.spark, self._volumes.path, str(allocation.window)
        )
        return allocation.months().groupBy(*_KEY).agg(total("smc"))

    def settle(self, allocation: Allocation) -> None:
        """Write the initial settlement volumes, unless they are already committed."""
        volumes = self._seller_volumes(allocation)
        self._volumes.commit(
            volumes.selectExpr(*_KEY, "smc AS smc_before", "smc AS smc_after"), 0
        )

    def restate(self, allocation: Allocation) -> None:
        """Merge in the volumes of a corrected allocation, replacing earlier restatements."""
        initial_volumes = (
            self._volumes.read().where("smc_before IS NOT NULL").drop("smc_after")
        )
        restated_volumes = self._seller_volumes(allocation).withColumnRenamed(
            "smc", "smc_after"
        )
        self._volumes.commit(initial_volumes.join(restated_volumes, list(_KEY), "full"))

    def adjustments(self) -> DataFrame:
        volumes = self._volumes.read().withColumns(
            {name: zeroifnull(name) for name in ("smc_before", "smc_after")}
        )
        return volumes.withColumn("adjustment", settled(expr("smc_after - smc_before")))
