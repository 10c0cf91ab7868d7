"""Classify points and weather publications by their codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, substring, when

from gasalloc.functions.cleaning import MISSING_POINT_ID
from gasalloc.modes import KINDS, SLOTS

# Company classes: the user's own seller, other sellers in the same group, and third parties.
WHOLESALE = "wholesale"
COMPANIES = ("parent", "affiliate", WHOLESALE)
# Maps each metering class (yearly, monthly, daily) to its reporting group.
TREATMENT_GROUPS = {"Y": "Y", "M": "GM", "G": "GM"}
UNDECLARED_TREATMENT = "ND"
OTHER_GROUP = "?"
# Label for a rolled-up dimension in total rows.
ALL = "ALL"


def _case_mapping_sql(col_name: str, mapping: dict[str, str | int]) -> str:
    when_clauses = " ".join(
        f"WHEN {code!r} THEN {value!r}" for code, value in mapping.items()
    )
    return f"CASE `{col_name}` {when_clauses} END"


def has_point_id() -> Column:
    """Return whether a row has a point id. Rows without one share a sentinel and cannot be tracked individually."""
    return col("point_id") != MISSING_POINT_ID


def distributor(point_id_col: str = "point_id") -> Column:
    """Extract the local network operator code from the point id prefix, or null if the id is invalid."""
    return when(
        col(point_id_col).rlike(r"\A(?!0+\z)[0-9]{14}\z"), substring(point_id_col, 1, 4)
    )


def usage_type(profile_col: str = "profile") -> Column:
    """Extract the gas usage type from the first character of the profile code."""
    return substring(profile_col, 1, 1)


def treatment_group(treatment_col: str = "treatment") -> Column:
    """Map a treatment code to its reporting group for a registry with validity intervals.

    Undeclared treatments form their own group; unknown codes map to null.
    """
    return expr(
        _case_mapping_sql(
            treatment_col,
            {**TREATMENT_GROUPS, UNDECLARED_TREATMENT: UNDECLARED_TREATMENT},
        )
    )


def snapshot_treatment_group(treatment_col: str = "treatment") -> Column:
    """Map a treatment code to its snapshot reporting group, defaulting to '?' if it is not a known metering class."""
    return coalesce(
        expr(_case_mapping_sql(treatment_col, TREATMENT_GROUPS)), lit(OTHER_GROUP)
    )


def treatment_bucket(treatment_col: str = "treatment") -> Column:
    """Return the detail file bucket: 'y' for yearly metered points and 'gm' for all others."""
    return expr(f"IF(`{treatment_col}` = 'Y', 'y', 'gm')")


def publication_priority(kind_col: str = "kind", slot_col: str = "slot") -> Column:
    """Return the priority of a publication's series (see ``Series.priority``), or null if the series is unknown."""
    kind_rank = _case_mapping_sql(
        kind_col, {code: rank for rank, code in enumerate(KINDS, 1)}
    )
    slot_rank = _case_mapping_sql(
        slot_col, {code: rank for rank, code in enumerate(SLOTS, 1)}
    )
    return expr(f"10 * {kind_rank} + {slot_rank}")
