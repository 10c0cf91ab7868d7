"""Load a run's inputs and build an allocation from them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from gasalloc.execution import CheckpointedTable, run_concurrently, measure, pin
from gasalloc.modes import BEST, FINAL, parse_mode_series
from gasalloc.operators.allocation import Allocation
from gasalloc.operators.basis import AllocationBasis
from gasalloc.operators.registry import (
    attach_company,
    physical_stations,
    splice_registries,
    with_window_validity,
)
from gasalloc.operators.weather import daily_factor_counts, filter_valid_publications
from gasalloc.periods import Period
from gasalloc.runs.preflight import build_preflight_report, validate_preflight_report
from gasalloc.sources.inputs import Inputs


def _load_weather(
    inputs: Inputs, window: Period, mode: str
) -> tuple[CheckpointedTable, DataFrame]:
    """Load the daily factors with row counts, and the valid publications among them, in one pass over the feed."""
    factor_counts = pin(daily_factor_counts(inputs.feed(window), window, mode))
    return replace(
        factor_counts, rows=factor_counts.rows.drop("priority", "issued_at")
    ), filter_valid_publications(factor_counts.rows)


def load_factors(inputs: Inputs, window: Period, mode: str) -> CheckpointedTable:
    """Load the daily factors, with their row counts, for the given window and mode."""
    return _load_weather(inputs, window, mode)[0]


def load_basis(
    inputs: Inputs, window: Period, mode: str | None = BEST
) -> AllocationBasis:
    """Load the weather, profiles and stations for a window concurrently.

    Pass ``mode=None`` to skip reading the feed in jobs that supply their own factors.
    """
    weather, zones, profiles = run_concurrently(
        inputs.spark,
        lambda: _load_weather(inputs, window, mode) if mode is not None else (),
        lambda: measure(physical_stations(inputs.stations())),
        lambda: pin(inputs.profiles(window)),
    )
    return AllocationBasis(window, zones, profiles, *weather)


def add_company_class(inputs: Inputs, points: DataFrame) -> DataFrame:
    """Add the seller's company class to each registry row."""
    return attach_company(points, measure(inputs.companies()))


def build_allocation(
    inputs: Inputs,
    window: Period,
    mode: str | None,
    load_points: Callable[[], DataFrame],
) -> Allocation:
    """Build an allocation from the registry rows returned by ``load_points``, loading the basis concurrently."""
    return Allocation(
        *run_concurrently(
            inputs.spark, load_points, lambda: load_basis(inputs, window, mode)
        )
    )


def load_allocation(
    inputs: Inputs, window: Period, mode: str | None = BEST
) -> Allocation:
    """Load the primary registry's allocation, for outputs that do not need the company class."""
    return build_allocation(inputs, window, mode, lambda: inputs.points(window))


def load_company_allocation(
    inputs: Inputs, window: Period, mode: str | None = BEST
) -> Allocation:
    """Load the primary registry's allocation, including each row's company class."""
    return build_allocation(
        inputs, window, mode, lambda: add_company_class(inputs, inputs.points(window))
    )


def uses_fallback(inputs: Inputs, mode: str) -> bool:
    """Return whether the fallback registry applies, which requires final mode and a configured path."""
    return mode == FINAL and inputs.fallback_path is not None


def choose_registry(
    primary: DataFrame,
    fallback: DataFrame | None,
    basis: AllocationBasis,
    mode: str,
    strict: bool,
) -> tuple[Allocation, list[Period]]:
    """Run the preflight checks, then return the allocation and the months that use the fallback registry."""
    report = build_preflight_report(
        basis.publications, basis.profiles.rows, primary, fallback, basis.window, [mode]
    )
    missing_months = {
        row.month
        for row in validate_preflight_report(report, strict)
        if row.primary_rows == 0 and fallback is not None
    }
    fallback_months = [
        period for period in basis.window.months() if period.month in missing_months
    ]
    return (
        Allocation(
            splice_registries(primary, fallback, basis.window, fallback_months), basis
        ),
        fallback_months,
    )


def load_run_allocation(
    inputs: Inputs,
    window: Period,
    mode: str,
    with_company: bool = True,
    strict: bool = False,
) -> Allocation:
    """Load the allocation for a run in the given mode, including fallback months.

    Failed preflight checks produce a warning, or raise the same error as the run if ``strict`` is set.
    """
    parse_mode_series(mode)
    basis, companies = run_concurrently(
        inputs.spark,
        lambda: load_basis(inputs, window, mode),
        lambda: measure(inputs.companies()) if with_company else None,
    )
    fallback = inputs.fallback(window) if uses_fallback(inputs, mode) else None
    allocation, _ = choose_registry(
        inputs.points(window), fallback, basis, mode, strict
    )
    return (
        allocation.of(attach_company(allocation.points, companies))
        if with_company
        else allocation
    )


def load_snapshot_allocation(
    inputs: Inputs, window: Period, mode: str = BEST
) -> Allocation:
    """Load the snapshot's allocation, treating every point as valid for the entire window."""
    return build_allocation(
        inputs,
        window,
        mode,
        lambda: with_window_validity(
            add_company_class(inputs, inputs.snapshot()), window
        ),
    )
