"""Jobs that execute end-to-end allocation runs and report on their outputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from gasalloc.execution import checkpoint
from gasalloc.modes import BEST, FINAL, FORECAST
from gasalloc.operators.anomalies import anomalous_months, anomaly_kpis
from gasalloc.operators.segments import union_and_sum_by_key
from gasalloc.operators.weather import latest_revision_counts
from gasalloc.periods import Period
from gasalloc.plans.defaults import (
    FINAL_WINDOW,
    PROVISIONAL_RUN_STAMP,
    WINDOW,
    destination,
)
from gasalloc.reports.scenarios import compute_daily_revisions
from gasalloc.runs import allocation, observatory, snapshot
from gasalloc.runs.allocation import CONTROL_TOTALS, AllocationRun
from gasalloc.runs.delivered import DeliveredFilesRun
from gasalloc.runs.loading import load_run_allocation
from gasalloc.runs.preflight import build_preflight_report
from gasalloc.sources.inputs import InputSource, Inputs
from gasalloc.sources.sinks import publish_csv


def allocation_run_final(
    spark: SparkSession,
    data: InputSource,
    window: Period = FINAL_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Run the settlement allocation with final weather and the fallback registry, and return its control totals."""
    run = AllocationRun(
        Inputs.of(spark, data), window, FINAL, destination(spark, output, "final_run")
    )
    run.publish()
    return run.summary()


def allocation_run_forecast(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Run the provisional allocation with the same-day forecast and return the published company aggregate."""
    run = AllocationRun(
        Inputs.of(spark, data),
        window,
        FORECAST,
        destination(spark, output, "forecast_run"),
    )
    run.publish()
    return run.read("by_company").drop("month")


def run_control_totals(
    spark: SparkSession,
    data: InputSource,
    window: Period = FINAL_WINDOW,
    mode: str = FINAL,
    output: str | None = None,
) -> DataFrame:
    """Run the allocation in the given mode and return the control totals published with its outputs."""
    run = AllocationRun(
        Inputs.of(spark, data),
        window,
        mode,
        destination(spark, output, "controlled_run"),
    )
    run.publish()
    return run.read(CONTROL_TOTALS)


def allocate_delivered_files(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    mode: str = BEST,
    output: str | None = None,
) -> DataFrame:
    """Run the allocation directly from the delivered registry files and return the outcome of each input line."""
    run = DeliveredFilesRun(
        Inputs.of(spark, data),
        window,
        mode,
        destination(spark, output, "delivered_run"),
    )
    run.publish()
    return run.outcomes


def allocation_run_resume(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Simulate a failure in a run's second month, resume the run and summarize its outputs.

    Returns the row counts and volume written per month and company, and the attempt that wrote them.
    """
    run_args = (
        Inputs.of(spark, data),
        window,
        BEST,
        destination(spark, output, "resumed_run"),
    )
    interrupted_run = AllocationRun(*run_args)
    first_month, *later_months = window.months()
    progress = interrupted_run.start_over()
    interrupted_run.complete_month(progress, first_month)
    if later_months:
        interrupted_run.write_month(progress, later_months[0], ["detail"])

    run = AllocationRun(*run_args)
    attempt_by_month = create_map(
        *map(lit, chain.from_iterable(run.resume().completed.items()))
    )
    output_totals = union_and_sum_by_key(
        ["month", "company"],
        run.read("detail").selectExpr("month", "company", "1 AS detail_rows", "smc"),
        run.read("anomalies").selectExpr("month", "company", "1 AS anomaly_rows"),
    )
    attempt = attempt_by_month[col("month")].alias("attempt")
    return output_totals.select(
        "month", "company", "detail_rows", "anomaly_rows", "smc", attempt
    )


def allocation_rerun_late_weather(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    first_run_stamp: str = PROVISIONAL_RUN_STAMP,
    output: str | None = None,
) -> DataFrame:
    """Publish aggregates using weather known before ``first_run_stamp``, then overwrite them with a full-feed rerun.

    Returns the change in each company's daily volume.
    """
    inputs = Inputs.of(spark, data)
    output_dir = destination(spark, output, "rerun")
    first_run = AllocationRun(
        replace(inputs, weather_before=first_run_stamp), window, BEST, output_dir
    )
    first_run.publish_preview()
    first_volumes = checkpoint(
        first_run.read("by_company").select("company", "gas_day", "smc")
    )
    rerun = AllocationRun(inputs, window, BEST, output_dir)
    rerun.publish()
    return compute_daily_revisions(first_volumes, rerun.read("by_company"))


def snapshot_run(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    mode: str = BEST,
    output: str | None = None,
) -> DataFrame:
    """Allocate the registry snapshot, which has no validity dates, and publish its daily aggregate."""
    output_dir = destination(spark, output, "snapshot_run")
    return snapshot.run_snapshot(Inputs.of(spark, data), window, mode, output_dir)


def segment_extracts(
    spark: SparkSession,
    data: InputSource,
    window: Period = WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Export the snapshot allocation in full and as spreadsheet-sized extracts, and return their row counts."""
    allocated = snapshot.allocate_snapshot(Inputs.of(spark, data), window, BEST)
    return snapshot.write_segment_extracts(
        allocated, destination(spark, output, "snapshot_run")
    )


def observatory_run(
    spark: SparkSession,
    data: InputSource,
    run_stamp: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Allocate the snapshot using observatory weather measurements and publish it under a run stamp."""
    output_dir = destination(spark, output, "observatory_runs")
    return observatory.run_by_observatory(Inputs.of(spark, data), output_dir, run_stamp)


def run_preflight(
    spark: SparkSession,
    data: InputSource,
    window: Period = FINAL_WINDOW,
    modes: Sequence[str] = (BEST, FINAL, FORECAST, "p1_11"),
) -> DataFrame:
    """Check that the weather series, profiles and a registry are available for each mode and month."""
    inputs = Inputs.of(spark, data)
    revision_counts = latest_revision_counts(inputs.feed(window))
    primary = inputs.points(window)
    fallback = inputs.fallback(window)
    return build_preflight_report(
        revision_counts, inputs.profiles(window), primary, fallback, window, modes
    )


def run_manifest(
    spark: SparkSession,
    data: InputSource,
    window: Period = FINAL_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Build and publish the final run's manifest without writing the detail output."""
    inputs = Inputs.of(spark, data)
    kpis = anomaly_kpis(
        anomalous_months(load_run_allocation(inputs, window, FINAL, with_company=False))
    )
    return publish_csv(
        allocation.build_run_manifest(kpis, inputs, window, FINAL),
        destination(spark, output, "manifest"),
    )
