"""Prepare registry rows for allocation: company, climate zone and the choice of registry."""

from __future__ import annotations

from collections.abc import Collection
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gasalloc.execution import CheckpointedTable
from gasalloc.functions.codes import WHOLESALE
from gasalloc.operators.intervals import split_by_month
from gasalloc.operators.segments import union_segments
from gasalloc.periods import Period

PRIMARY, FALLBACK = "primary", "fallback"


class UncoveredMonthError(ValueError):
    """No registry has a row for some month of the window."""


def attach_company(points: DataFrame, companies: CheckpointedTable) -> DataFrame:
    """Add the seller's ``company`` class; every seller outside the group is wholesale."""
    return points.join(companies.for_join(), "vat_id", "left").fillna(
        {"company": WHOLESALE}
    )


def physical_stations(stations: DataFrame) -> DataFrame:
    """The ``station`` and ``zone`` of the stations that are not an alias of another."""
    return stations.where("station = physical_station").select("station", "zone")


def attach_zone(points: DataFrame, zones: CheckpointedTable) -> DataFrame:
    """Add the ``zone`` of each matching row of :func:`physical_stations`, or null if there is none."""
    return points.join(zones.for_join(), "station", "left")


def with_window_validity(snapshot: DataFrame, window: Period) -> DataFrame:
    """Treat every row of a snapshot as valid on all days of the window."""
    return snapshot.withColumns(
        {"valid_from": lit(window.start), "valid_to": lit(window.end)}
    )


def count_rows_per_month(points: DataFrame, months: list[Period]) -> DataFrame:
    """How many registry rows touch each monthly period; a month without any has no row."""
    return split_by_month(points, months).groupBy("month").count()


def months_without_rows(points: DataFrame, months: list[Period]) -> list[Period]:
    """The monthly periods that no registry row touches. Runs a job that returns one row per month."""
    covered = (
        {row.month for row in count_rows_per_month(points, months).collect()}
        if months
        else set()
    )
    return [period for period in months if period.month not in covered]


def _clip_to_periods(
    points: DataFrame, periods: list[Period], source: str
) -> DataFrame | None:
    """The rows that touch the periods, with validity cut to each so that no day is allocated twice."""
    if not periods:
        return None
    bounds = {"valid_from": col("piece_from"), "valid_to": col("piece_to")}
    pieces = split_by_month(points, periods).withColumns(bounds)
    return pieces.selectExpr("month", f"'{source}' AS source", *points.columns)


def registry_with_fallback(
    primary: DataFrame, fallback: DataFrame, window: Period
) -> DataFrame:
    """One row per month and registry row, from the fallback where the primary has no row at all.

    The choice is per month, never per point. It is made up front, so a registry that
    is not needed is not part of the plan.
    """
    lacking = months_without_rows(primary, window.months())
    uncovered = months_without_rows(fallback, lacking)
    if uncovered:
        raise UncoveredMonthError(
            f"no registry covers {', '.join(period.month for period in uncovered)}"
        )
    covered = [period for period in window.months() if period not in lacking]
    return union_segments(
        _clip_to_periods(primary, covered, PRIMARY),
        _clip_to_periods(fallback, lacking, FALLBACK),
    )


def splice_registries(
    primary: DataFrame,
    fallback: DataFrame | None,
    window: Period,
    fallback_months: Collection[Period],
) -> DataFrame:
    """A registry that allocates like :func:`registry_with_fallback`, cut only where the source changes."""
    if not fallback_months:
        return primary
    stretches: dict[bool, list[Period]] = {False: [], True: []}
    for falls_back, run in groupby(
        window.months(), lambda period: period in fallback_months
    ):
        months = list(run)
        stretches[falls_back].append(Period(months[0].start, months[-1].end))
    spliced = union_segments(
        _clip_to_periods(primary, stretches[False], PRIMARY),
        _clip_to_periods(fallback, stretches[True], FALLBACK),
    )
    return spliced.drop("month", "source")
