"""Resolve chains of station aliases to their physical stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gasalloc.execution import materialize_to_parquet


def resolve_aliases(stations: DataFrame) -> DataFrame:
    """Return one row per station with its ``status`` and resolved ``physical_station``, ``hops`` and ``zone``.

    The status is 'physical', 'resolved', 'dangling' (missing target) or 'loop'.
    Uses pointer jumping: each iteration advances an unresolved chain to its target's target, doubling
    the distance covered. If no chain terminates in an iteration, all remaining chains lead into cycles.
    """
    chains = (
        stations.where("station IS NOT NULL")
        .groupBy("station")
        .agg(
            expr("bool_or(station <=> physical_station) AS physical"),
            expr("min(physical_station) AS link"),
            expr("min(IF(station = physical_station, zone, NULL)) AS zone"),
        )
        .selectExpr(
            "station",
            "IF(physical, 'physical', NULL) AS status",
            "IF(physical, station, link) AS target",
            "IF(physical, 0L, 1L) AS hops",
            "zone",
        )
    )
    previous_unresolved_count = None
    while True:
        chains = materialize_to_parquet(chains, "aliases")
        unresolved_count = chains.where("status IS NULL").count()
        if unresolved_count in (0, previous_unresolved_count):
            break
        chains = _advance_alias_chains(chains)
        previous_unresolved_count = unresolved_count
    is_resolved = "status IN ('physical', 'resolved')"
    return chains.selectExpr(
        "station",
        "coalesce(status, 'loop') AS status",
        f"IF({is_resolved}, target, NULL) AS physical_station",
        f"IF({is_resolved}, CAST(hops AS INT), NULL) AS hops",
        "zone",
    )


def _advance_alias_chains(chains: DataFrame) -> DataFrame:
    targets = chains.selectExpr(
        "station AS target", "struct(status, target, hops, zone) AS ahead"
    )
    advanced = (
        chains.where("status IS NULL")
        .join(targets, "target", "left")
        .selectExpr(
            "station",
            """CASE WHEN ahead IS NULL THEN 'dangling'
                WHEN ahead.status = 'physical' THEN 'resolved'
                ELSE ahead.status END AS status""",
            "ahead.target",
            "hops + ahead.hops AS hops",
            "ahead.zone",
        )
    )
    return chains.where("status IS NOT NULL").unionByName(advanced)
