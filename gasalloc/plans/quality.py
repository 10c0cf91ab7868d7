"""Data quality jobs for allocations. They use the best available weather unless another mode is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasalloc.execution import run_concurrently
from gasalloc.modes import BEST
from gasalloc.operators.aliases import resolve_aliases
from gasalloc.operators.anomalies import anomalous_months, anomaly_kpis
from gasalloc.periods import Period
from gasalloc.plans.defaults import WINDOW
from gasalloc.reports import quality
from gasalloc.runs.loading import (
    load_allocation,
    load_company_allocation,
    load_run_allocation,
)
from gasalloc.sources.inputs import InputSource, Inputs


def anomaly_kpis_by_month(
    spark: SparkSession, data: InputSource, window: Period = WINDOW, mode: str = BEST
) -> DataFrame:
    """Return monthly counts of anomalous rows and points, and the annual volume affected."""
    return anomaly_kpis(
        anomalous_months(
            load_run_allocation(
                Inputs.of(spark, data), window, mode, with_company=False
            )
        )
    )


def anomaly_causes(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Count anomalies by month and root cause, showing which input needs fixing."""
    inputs = Inputs.of(spark, data)
    return quality.count_anomalies_by_cause(
        load_allocation(inputs, window), inputs.stations()
    )


def anomaly_episodes(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Group anomalies into episodes for triage: one row per point and run of consecutive days."""
    return quality.find_anomaly_episodes(
        load_allocation(Inputs.of(spark, data), window)
    )


def segment_counts(
    spark: SparkSession, data: InputSource, window: Period = WINDOW, mode: str = BEST
) -> DataFrame:
    """Count rows and points per detail file, as control totals for downstream consumers."""
    return quality.count_by_segment(
        load_run_allocation(Inputs.of(spark, data), window, mode)
    )


def null_counts(
    spark: SparkSession, data: InputSource, window: Period = WINDOW, mode: str = BEST
) -> DataFrame:
    """Count null weather factors and null volumes across point-days, by month and company class."""
    return quality.null_counts(
        load_run_allocation(Inputs.of(spark, data), window, mode)
    )


def multiplied_allocations(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Report the daily volume double-counted due to overlaps, duplicate lookup keys or tied factors."""
    return quality.multiplied_allocations(
        load_allocation(Inputs.of(spark, data), window)
    )


def reconcile_outputs(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Reconcile the three aggregates against the detail rows, by company and day."""
    return quality.reconcile_allocation(
        load_company_allocation(Inputs.of(spark, data), window)
    )


def recover_alias_volumes(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Compute the volume left unallocated because points reference an alias instead of the physical station."""
    inputs = Inputs.of(spark, data)
    allocation, aliases = run_concurrently(
        spark,
        lambda: load_company_allocation(inputs, window),
        lambda: resolve_aliases(inputs.stations()),
    )
    return quality.compute_recoverable_alias_volumes(allocation, aliases)
