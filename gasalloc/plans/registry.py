"""Jobs that validate, repair and report on the delivery point registry."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from gasalloc.execution import run_concurrently
from gasalloc.filesystem import join_path
from gasalloc.operators.aliases import resolve_aliases
from gasalloc.operators.repair import repair_registry
from gasalloc.operators.sites import link_point_codes
from gasalloc.periods import Period
from gasalloc.plans.defaults import (
    ACCOUNTING_YEAR,
    CUT_OVER,
    GAS_YEAR,
    WINDOW,
    destination,
)
from gasalloc.reports import portfolios, registry
from gasalloc.reports.scenarios import compute_repair_impact
from gasalloc.runs.loading import add_company_class, load_company_allocation
from gasalloc.sources.inputs import InputSource, Inputs
from gasalloc.sources.sinks import publish_table

_SINCE_CUT_OVER = Period(CUT_OVER, GAS_YEAR.end)


def registry_field_audit(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count missing and invalid fields in both registries by seller, so sellers can be asked to correct them."""
    inputs = Inputs.of(spark, data)
    return registry.audit_fields(inputs.points(), inputs.fallback())


def profile_year_check(
    spark: SparkSession, data: InputSource, window: Period = GAS_YEAR
) -> DataFrame:
    """Check that each load profile is complete and sums to 100 percent, and count the registry rows that use it."""
    inputs = Inputs.of(spark, data)
    return registry.check_annual_profiles(
        inputs.profiles(window), inputs.points(), window
    )


def unallocated_points(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Find registry rows that an allocation run drops without reporting them as anomalies."""
    inputs = Inputs.of(spark, data)
    return registry.find_unallocated_points(inputs.points(), inputs.profiles(), window)


def annual_volume_outliers(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find registry rows whose annual volume is an outlier for their profile, e.g. due to a unit error."""
    return registry.find_volume_outliers(Inputs.of(spark, data).points())


def registry_overlaps(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find overlapping validity periods, in which a point would be allocated more than once."""
    return registry.overlaps(Inputs.of(spark, data).points())


def registry_gaps(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find gaps between a point's validity intervals, in which its gas is unallocated."""
    return registry.find_validity_gaps(Inputs.of(spark, data).points())


def registry_reconciliation(
    spark: SparkSession, data: InputSource, cut_over: date = CUT_OVER
) -> DataFrame:
    """Compare each point's fallback and primary registry records at the cut-over."""
    inputs = Inputs.of(spark, data)
    cut_over_window = Period(cut_over - timedelta(days=1), cut_over)
    return registry.reconcile_registries(
        inputs.points(cut_over_window), inputs.fallback(cut_over_window), cut_over
    )


def registry_compaction(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write the registry with redundant rows merged, and quarantine rows without an ID or validity interval."""
    points = Inputs.of(spark, data).points()
    output_dir = destination(spark, output, "compaction")
    compacted, _ = run_concurrently(
        spark,
        lambda: publish_table(
            registry.merge_validity_intervals(points), join_path(output_dir, "registry")
        ),
        lambda: publish_table(
            registry.find_timeline_exclusions(points),
            join_path(output_dir, "quarantine"),
        ),
    )
    return compacted


def _build_repaired_registry(inputs: Inputs) -> DataFrame:
    return repair_registry(
        inputs.points(),
        inputs.snapshot(),
        inputs.fallback(),
        inputs.stations(),
        inputs.profiles(),
    )


def registry_auto_repair(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write the registry with overlaps resolved, gaps closed and invalid values imputed from other records."""
    return publish_table(
        _build_repaired_registry(Inputs.of(spark, data)),
        destination(spark, output, "repaired_registry"),
    )


def registry_repair_impact(
    spark: SparkSession, data: InputSource, window: Period = WINDOW
) -> DataFrame:
    """Preview how the automatic repair would change each company's volume and anomalies."""
    inputs = Inputs.of(spark, data)
    baseline, repaired_points = run_concurrently(
        spark,
        lambda: load_company_allocation(inputs, window),
        lambda: add_company_class(inputs, _build_repaired_registry(inputs)),
    )
    return compute_repair_impact(baseline, baseline.of(repaired_points))


def resolve_station_aliases(spark: SparkSession, data: InputSource) -> DataFrame:
    """Resolve each station code to its physical station and count the registry rows that use the code."""
    inputs = Inputs.of(spark, data)
    return registry.with_registry_row_count(
        resolve_aliases(inputs.stations()), inputs.points(), "station"
    )


def linked_point_codes(spark: SparkSession, data: InputSource) -> DataFrame:
    """Group the point codes from both registries into sites connected by shared meters."""
    return link_point_codes(Inputs.of(spark, data).meters())


def split_validity_by_month(
    spark: SparkSession, data: InputSource, window: Period = ACCOUNTING_YEAR
) -> DataFrame:
    """Split validity intervals at month boundaries for monthly accounting."""
    return registry.monthly_pieces(Inputs.of(spark, data).points(window), window)


def seller_switches(spark: SparkSession, data: InputSource) -> DataFrame:
    """Aggregate the points and annual volume that switch between sellers each month."""
    return portfolios.aggregate_seller_switches(Inputs.of(spark, data).points())


def portfolio_by_day(
    spark: SparkSession, data: InputSource, window: Period = ACCOUNTING_YEAR
) -> DataFrame:
    """Compute each seller's daily point count, gains and losses."""
    return portfolios.compute_daily_portfolios(Inputs.of(spark, data).points(), window)


def portfolio_projection(
    spark: SparkSession,
    data: InputSource,
    window: Period = _SINCE_CUT_OVER,
    months_ahead: int = 12,
) -> DataFrame:
    """Project each seller's monthly point count from the switching rates observed in the window."""
    return portfolios.project_portfolios(
        Inputs.of(spark, data).points(window), window, months_ahead
    )
