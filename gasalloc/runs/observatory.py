"""Allocate every snapshot point for each day of its profile using measured observatory weather."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from gasalloc.execution import (
    sort_for_compression,
    run_concurrently,
    prepare_lookup,
    pin,
    spread,
)
from gasalloc.filesystem import join_path
from gasalloc.functions.volumes import total
from gasalloc.operators.allocation import (
    attach_observatory_weather,
    expand_by_profile,
    with_volumes,
)
from gasalloc.sources.inputs import Inputs
from gasalloc.sources.sinks import publish_csv

_COLUMNS = (
    "point_id",
    "station",
    "vat_id",
    "treatment",
    "profile",
    "annual_volume",
    "gas_day",
    "c_wkr",
    "c_const",
    "physical_station",
    "zone",
    "observatory",
    "wkr",
    "k",
    "smc",
)


def allocate_by_observatory(inputs: Inputs) -> DataFrame:
    """Return point-day rows without filtering by window or validity dates.

    Alias stations are included, since each one also maps to an observatory.
    """
    return _allocate(inputs)[0]


def _allocate(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the point-day rows and their source points, with each point's day count in ``days``."""
    stations, profiles, weather = run_concurrently(
        inputs.spark,
        lambda: prepare_lookup(inputs.stations(with_observatory=True)),
        lambda: pin(inputs.profiles()),
        lambda: pin(inputs.observatory_weather()),
    )
    profile_day_counts = profiles.for_join(
        lambda df: df.groupBy("profile").agg(count("*").alias("days"))
    )
    points = inputs.snapshot().join(profile_day_counts, "profile")
    # A full year of rows for one point exceeds gzip's sliding window, so expand to days one month at a time.
    profile_months = profiles.for_join(
        lambda df: df.select("profile", "year_month").distinct()
    )
    point_months = (
        spread(points, col("days"))
        .join(stations, "station", "left")
        .join(profile_months, "profile")
    )
    join_key = ("profile", "year_month")
    point_days = expand_by_profile(
        sort_for_compression(point_months, *join_key, "observatory", "station"),
        profiles,
        join_key,
    )
    return (
        with_volumes(attach_observatory_weather(point_days, weather)).selectExpr(
            *_COLUMNS
        ),
        points,
    )


def write_run_snapshot(
    df: DataFrame, output: str, run_stamp: str | None = None, expected_rows: int = 0
) -> DataFrame:
    """Write ``df`` to ``output/run=<stamp>`` and return the written rows.

    The stamp defaults to the current UTC time. An existing stamp is rejected, so earlier runs are never overwritten.
    """
    stamp = run_stamp or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")
    if not re.fullmatch(r"[\w.-]+", stamp):
        raise ValueError(
            f"a run stamp may hold only letters, digits, '_', '.' and '-', not {stamp!r}"
        )
    return publish_csv(
        df,
        join_path(output, f"run={stamp}"),
        replace=False,
        expected_rows=expected_rows,
    )


def run_by_observatory(
    inputs: Inputs, output: str, run_stamp: str | None = None
) -> DataFrame:
    """Allocate using measured weather, publish the detail under a run stamp and return the written rows."""
    point_days, points = _allocate(inputs)
    return write_run_snapshot(
        point_days, output, run_stamp, points.agg(total("days")).first().days
    )
