"""Repair the registry before a run, so that every day of a point is allocated exactly once.

Each rule is recorded in the ``repairs`` column of the rows it changed:

``station_recoded``, ``profile_recoded``
    A code that differs from exactly one known code only by spaces, case, leading zeros or a
    '.0' is normalized to that code, and an alias station is resolved to its physical station.
``station_filled``, ``profile_filled``, ``annual_volume_filled``
    A value that is still unusable is filled from the point's other records, by source priority
    (primary registry, snapshot, fallback) and then by recency.
``dates_swapped``
    The bounds of an inverted interval are swapped.
``end_filled``
    A missing end date is set to the day before the point's next row starts. If there is no next
    row, it is inherited from an earlier overlapping row.
``duplicates_dropped``
    Rows are deduplicated by point and start date, keeping the longest, then the most complete.
``overlap_cut``, ``resumed``
    A row is truncated where a later one starts. When the later row ends, the earlier row with
    the latest end date resumes.
``gap_closed``
    A gap is closed by extending the preceding row: a seller supplies until the next one starts.

Nothing else is inferred. A row with a value that stays unusable is kept and flagged in ``problem``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lead,
    struct,
    when,
)

from gasalloc.execution import prepare_lookup, pin, materialize_to_parquet
from gasalloc.functions.codes import has_point_id
from gasalloc.functions.volumes import is_finite
from gasalloc.operators.aliases import resolve_aliases
from gasalloc.operators.segments import union_segments
from gasalloc.operators.skew import skew_join
from gasalloc.sources.readers import POINT_ATTRIBUTES, REGISTRY_COLUMNS

_FILLABLE_COLUMNS = ("station", "profile", "annual_volume")
_USABLE_COLUMNS = tuple(f"usable_{name}" for name in _FILLABLE_COLUMNS)
_CONTENT_COLUMNS = (*POINT_ATTRIBUTES, *_USABLE_COLUMNS, "dates_swapped")
_TIMELINE_REPAIRS = (
    "dates_swapped",
    "end_filled",
    "duplicates_dropped",
    "overlap_cut",
    "resumed",
    "gap_closed",
)


def repair_registry(
    points: DataFrame,
    snapshot: DataFrame,
    fallback: DataFrame,
    stations: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Return the repaired primary registry, with each row's ``repairs`` and any remaining ``problem``."""
    resolved_stations = resolve_aliases(stations).where("zone IS NOT NULL")
    code_lookups = {
        "station": _build_code_lookup(
            resolved_stations.selectExpr(
                "station AS code", "physical_station AS meaning"
            )
        ),
        "profile": _build_code_lookup(
            profiles.selectExpr("profile AS code", "profile AS meaning")
            .dropna()
            .distinct()
        ),
    }
    registry = materialize_to_parquet(
        _with_usable_values(
            _swap_inverted_dates(points.select(*REGISTRY_COLUMNS)), code_lookups
        ),
        "registry",
    )
    has_timeline_key = has_point_id() & isnotnull("valid_from")

    incomplete = registry.where(
        has_point_id()
        & expr(" OR ".join(f"{name} IS NULL" for name in _USABLE_COLUMNS))
    )
    incomplete_ids = pin(incomplete.select("point_id").distinct())
    primary_rows, snapshot_rows, fallback_rows = (
        skew_join(source, incomplete_ids, ["point_id"], "left_semi")
        for source in (registry, snapshot, fallback)
    )
    donor_records = union_segments(
        primary_rows.selectExpr(
            "point_id", *_USABLE_COLUMNS, "3 AS trust", "valid_from AS since"
        ),
        _with_usable_values(snapshot_rows, code_lookups).selectExpr(
            "point_id", *_USABLE_COLUMNS, "2 AS trust", "NULL AS since"
        ),
        _with_usable_values(fallback_rows, code_lookups).selectExpr(
            "point_id", *_USABLE_COLUMNS, "1 AS trust", "valid_from AS since"
        ),
    )
    timelines = _repair_timelines(registry.where(has_timeline_key)).join(
        _select_donor_values(donor_records), "point_id", "left"
    )
    return _build_repair_output(
        timelines.unionByName(
            registry.where(~has_timeline_key), allowMissingColumns=True
        )
    )


def _normalize_code(column: str) -> Column:
    """Strip spreadsheet and data entry artifacts from a code, and prefix it to avoid collisions with real codes."""
    return expr(rf"concat('~', regexp_replace(upper(trim({column})), r'^0+|\.0$', ''))")


def _build_code_lookup(known_codes: DataFrame) -> DataFrame:
    """Map each known ``code``, and each unambiguous normalized form, to its canonical code."""
    normalized = known_codes.groupBy(_normalize_code("code").alias("code")).agg(
        expr("min(meaning) AS meaning"), expr("min(meaning) = max(meaning) AS certain")
    )
    unambiguous = (
        normalized.where("certain")
        .drop("certain")
        .join(known_codes, "code", "left_anti")
    )
    return prepare_lookup(known_codes.unionByName(unambiguous))


def _with_usable_values(df: DataFrame, code_lookups: dict[str, DataFrame]) -> DataFrame:
    """Add ``usable_station``, ``usable_profile`` and ``usable_annual_volume``; null where the value is unusable."""
    for name, lookup in code_lookups.items():
        df = (
            df.join(
                lookup.selectExpr(f"code AS {name}", "meaning AS exact"), name, "left"
            )
            .withColumn("plain", when(isnull("exact"), _normalize_code(name)))
            .join(
                lookup.selectExpr("code AS plain", "meaning AS similar"),
                "plain",
                "left",
            )
            .withColumn(f"usable_{name}", coalesce("exact", "similar"))
            .drop("plain", "exact", "similar")
        )
    is_valid_volume = is_finite("annual_volume") & expr("annual_volume >= 0")
    return df.withColumn(
        "usable_annual_volume", when(is_valid_volume, col("annual_volume"))
    )


def _swap_inverted_dates(points: DataFrame) -> DataFrame:
    return points.withColumn(
        "dates_swapped", expr("valid_from > valid_to")
    ).withColumns(
        {
            "valid_from": expr("IF(dates_swapped, valid_to, valid_from)"),
            "valid_to": expr("IF(dates_swapped, valid_from, valid_to)"),
        }
    )


def _select_donor_values(records: DataFrame) -> DataFrame:
    """Select each point's best usable value for each fillable column, by source priority and then recency."""

    def select_best_value(name: str) -> Column:
        ranked = struct("trust", "since", col(f"usable_{name}").alias("value"))
        return F.max(when(isnotnull(f"usable_{name}"), ranked))["value"].alias(
            f"donor_{name}"
        )

    return records.groupBy("point_id").agg(*map(select_best_value, _FILLABLE_COLUMNS))


def _repair_timelines(df: DataFrame) -> DataFrame:
    """Resolve gaps and overlaps so that exactly one row covers each day from a point's first to its last.

    Rows are first deduplicated by point and start date, which bounds the size of every window partition.
    """
    completeness = expr(
        " + ".join(f"CAST({name} IS NOT NULL AS INT)" for name in _USABLE_COLUMNS)
    )
    candidate = struct(
        "valid_to",
        completeness.alias("completeness"),
        struct("valid_to", *_CONTENT_COLUMNS).alias("own"),
    )
    by_start = Window.partitionBy("point_id").orderBy("valid_from")
    deduplicated = (
        df.groupBy("point_id", "valid_from")
        .agg(F.max(candidate)["own"].alias("own"), expr("count(*) > 1 AS duplicated"))
        .withColumns(
            {
                "before_next": lead("valid_from").over(by_start) - 1,
                "outer": F.max("own").over(
                    by_start.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
        .withColumn(
            "resumes",
            expr(
                "outer.valid_to > own.valid_to AND coalesce(before_next > own.valid_to, true)"
            ),
        )
        .withColumn(
            "inherited_end",
            expr("IF(outer.valid_to >= valid_from, outer.valid_to, NULL)"),
        )
    )
    intervals = deduplicated.selectExpr(
        "point_id",
        "duplicated",
        "resumes",
        """stack(2,
            false, own, valid_from, IF(resumes, own.valid_to, coalesce(before_next, own.valid_to, inherited_end)),
            true, outer, own.valid_to + 1, coalesce(before_next, outer.valid_to)
        ) AS (resumed, content, piece_from, piece_to)""",
    )
    return intervals.where("NOT resumed OR resumes").selectExpr(
        "point_id",
        *(f"content.{name}" for name in _CONTENT_COLUMNS),
        "piece_from AS valid_from",
        "piece_to AS valid_to",
        "content.valid_to IS NULL AND piece_to IS NOT NULL AS end_filled",
        "duplicated AND NOT resumed AS duplicates_dropped",
        "piece_to < content.valid_to AS overlap_cut",
        "resumed",
        "piece_to > content.valid_to AS gap_closed",
    )


def _build_repair_output(df: DataFrame) -> DataFrame:
    repair_conditions = {
        **{
            f"{name}_recoded": f"usable_{name} != {name}"
            for name in ("station", "profile")
        },
        **{
            f"{name}_filled": f"usable_{name} IS NULL AND donor_{name} IS NOT NULL"
            for name in _FILLABLE_COLUMNS
        },
        **{name: name for name in _TIMELINE_REPAIRS},
    }
    labels = ", ".join(
        f"IF({condition}, '{label}', NULL)"
        for label, condition in repair_conditions.items()
    )
    missing_value_cases = " ".join(
        f"WHEN coalesce(usable_{name}, donor_{name}) IS NULL THEN 'no_{name}'"
        for name in _FILLABLE_COLUMNS
    )
    return df.selectExpr(
        *(
            (
                f"coalesce(usable_{name}, donor_{name}, {name}) AS {name}"
                if name in _FILLABLE_COLUMNS
                else name
            )
            for name in REGISTRY_COLUMNS
        ),
        f"nullif(concat_ws(',', {labels}), '') AS repairs",
        f"CASE WHEN valid_from IS NULL OR valid_to IS NULL THEN 'no_validity' {missing_value_cases} END AS problem",
    )
