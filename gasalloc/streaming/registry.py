"""Streaming job for delivered registry rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasalloc.execution import run_concurrently, pin
from gasalloc.filesystem import join_path
from gasalloc.operators.aggregates import (
    COMPANY_KEY,
    aggregate_by_company,
    sum_measures,
)
from gasalloc.operators.allocation import Allocation
from gasalloc.operators.anomalies import find_anomalies
from gasalloc.operators.basis import AllocationBasis
from gasalloc.operators.registry import attach_company
from gasalloc.operators.segments import union_segments
from gasalloc.sources import schemas
from gasalloc.sources.readers import read_points
from gasalloc.sources.tables import (
    BatchLog,
    VersionedTable,
    record_or_validate_settings,
)
from gasalloc.streaming.job import StreamJob


class CompanyVolumes(StreamJob):
    """Allocates each batch of registry rows, adds it to the company aggregate and logs its anomalies."""

    schema = schemas.REGISTRY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        basis: AllocationBasis,
        companies: DataFrame,
    ) -> None:
        super().__init__(spark, folder)
        record_or_validate_settings(spark, folder, str(basis.window))
        self.basis = basis
        self.companies = pin(companies)
        self.sums = VersionedTable(spark, join_path(folder, "by_company"))
        self.anomalies = BatchLog(spark, join_path(folder, "anomalies"))

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return attach_company(read_points(raw_df, self.basis.window), self.companies)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        allocation = Allocation(batch_df, self.basis)
        previous_totals = self.sums.read(before=batch_id)
        totals = sum_measures(
            union_segments(previous_totals, aggregate_by_company(allocation)),
            COMPANY_KEY,
        )
        run_concurrently(
            self.spark,
            lambda: self.sums.commit(totals, batch_id),
            lambda: self.anomalies.commit(
                find_anomalies(allocation.anomalous_days()), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.sums.read()
