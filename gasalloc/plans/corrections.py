"""Jobs that apply the registry correction log."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gasalloc.execution import run_concurrently
from gasalloc.modes import BEST
from gasalloc.operators.corrections import apply_corrections, update_history
from gasalloc.periods import Period
from gasalloc.plans.defaults import (
    PROVISIONAL_RUN_DAY,
    PROVISIONAL_RUN_STAMP,
    WINDOW,
    destination,
)
from gasalloc.reports.scenarios import decompose_volume_change
from gasalloc.runs.loading import (
    add_company_class,
    load_allocation,
    load_company_allocation,
    load_factors,
)
from gasalloc.sources.inputs import InputSource, Inputs
from gasalloc.sources.sinks import publish_table
from gasalloc.stores.registry import RegistryStore
from gasalloc.stores.settlement import SettlementStore


def registry_upsert(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Store the registry, merge the correction messages into it and return the result."""
    inputs = Inputs.of(spark, data)
    store = RegistryStore(spark, destination(spark, output, "registry_store"))
    store.initialise(inputs.points())
    store.merge(inputs.updates())
    return store.read()


def registry_as_of(
    spark: SparkSession, data: InputSource, day: date = PROVISIONAL_RUN_DAY
) -> DataFrame:
    """Return a point-in-time view of the registry, applying only corrections received before ``day``."""
    inputs = Inputs.of(spark, data)
    return apply_corrections(
        inputs.points(), inputs.updates().where(f"received_at < TIMESTAMP_NTZ '{day}'")
    )


def registry_update_history(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Publish the version history of each corrected registry row, for auditing past runs."""
    history = update_history(Inputs.of(spark, data).updates())
    return publish_table(history, destination(spark, output, "update_history"))


def reallocation_after_updates(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Restate the stored monthly seller volumes after corrections and return the settlement adjustments."""
    inputs = Inputs.of(spark, data)
    allocation, corrected_points = run_concurrently(
        spark,
        lambda: load_allocation(inputs, window),
        lambda: apply_corrections(inputs.points(window), inputs.updates()),
    )
    store = SettlementStore(spark, destination(spark, output, "settlement_store"))
    store.settle(allocation)
    store.restate(allocation.of(corrected_points))
    return store.adjustments()


def explain_volume_change(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    first_run_stamp: str = PROVISIONAL_RUN_STAMP,
) -> DataFrame:
    """Attribute the volume change since an earlier run to weather revisions and registry corrections."""
    inputs = Inputs.of(spark, data)
    revised_allocation, early_factors, corrected_points = run_concurrently(
        spark,
        lambda: load_company_allocation(inputs, window),
        lambda: load_factors(
            replace(inputs, weather_before=first_run_stamp), window, BEST
        ),
        lambda: add_company_class(
            inputs, apply_corrections(inputs.points(window), inputs.updates())
        ),
    )
    return decompose_volume_change(
        revised_allocation.on_basis(factors=early_factors),
        revised_allocation,
        revised_allocation.of(corrected_points),
    )
