"""Run allocations on a registry snapshot, which has no validity dates, so every point is active every day."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame

from gasalloc.execution import run_concurrently, materialize_to_parquet
from gasalloc.filesystem import join_path
from gasalloc.functions.codes import COMPANIES, TREATMENT_GROUPS
from gasalloc.modes import STANDARD_MODES
from gasalloc.operators.aggregates import aggregate_snapshot
from gasalloc.operators.allocation import DETAIL_COLUMNS, Allocation
from gasalloc.operators.extracts import cap_rows, count_rows_per_hash_bucket
from gasalloc.operators.segments import filter_segment, union_segments
from gasalloc.operators.weather import require_series
from gasalloc.periods import Period
from gasalloc.runs.loading import load_snapshot_allocation
from gasalloc.sources.inputs import Inputs
from gasalloc.sources.sinks import publish_csv

# Row limit per extract, so that it can still be opened in a spreadsheet.
MAX_EXTRACT_ROWS = 250_000
FULL_EXTRACT = "all"
_EXTRACT_COLUMNS = (
    *DETAIL_COLUMNS,
    "treatment_group",
    "c_wkr",
    "c_const",
    "k",
    "k_no_wkr",
    "smc_no_wkr",
)
_SEGMENT_COLUMNS = ("company", "treatment_group")
_SEGMENTS = {
    f"{company}_{group.lower()}": (company, group)
    for company in COMPANIES
    for group in TREATMENT_GROUPS.values()
}


def allocate_snapshot(inputs: Inputs, window: Period, mode: str) -> Allocation:
    """Build the snapshot allocation. Only the three standard modes are supported, not named series."""
    if mode not in STANDARD_MODES:
        raise ValueError(
            f"unknown mode {mode!r} for a snapshot run: use {', '.join(STANDARD_MODES)}"
        )
    require_series(inputs.feed(window), window, mode)
    return load_snapshot_allocation(inputs, window, mode)


def run_snapshot(inputs: Inputs, window: Period, mode: str, output: str) -> DataFrame:
    """Overwrite ``output/aggregate`` with the snapshot's daily aggregate and return the written rows."""
    return publish_csv(
        aggregate_snapshot(allocate_snapshot(inputs, window, mode)),
        join_path(output, "aggregate"),
    )


def write_segment_extracts(
    allocation: Allocation, output: str, cap: int = MAX_EXTRACT_ROWS
) -> DataFrame:
    """Write the full allocation and one capped extract per company and treatment group.

    Each is written to its own folder under ``output/extracts``. Returns one row per extract
    with its available and written row counts.
    """
    allocation = allocation.of(materialize_to_parquet(allocation.points, "snapshot"))
    bucket_counts: dict[tuple[str, str], dict[int, int]] = defaultdict(dict)
    for company, group, bucket, row_count in count_rows_per_hash_bucket(
        allocation, *_SEGMENT_COLUMNS
    ).collect():
        bucket_counts[company, group][bucket] = row_count

    def write_extract(name: str, df: DataFrame, available_rows: int) -> DataFrame:
        path = join_path(output, "extracts", name)
        expected_rows = available_rows if name == FULL_EXTRACT else 0
        written_df = publish_csv(
            df.selectExpr(*_EXTRACT_COLUMNS), path, expected_rows=expected_rows
        )
        return written_df.selectExpr(
            f"'{name}' AS extract_name",
            f"{available_rows}L AS available_rows",
            "count(*) AS written_rows",
        )

    def write_segment(name: str, segment: tuple[str, str]) -> DataFrame:
        segment_allocation = allocation.of(filter_segment(allocation.points, *segment))
        return write_extract(
            name,
            cap_rows(segment_allocation, bucket_counts[segment], cap),
            sum(bucket_counts[segment].values()),
        )

    extract_counts = run_concurrently(
        allocation.points.sparkSession,
        partial(
            write_extract,
            FULL_EXTRACT,
            allocation.days_for_files(),
            sum(sum(counts.values()) for counts in bucket_counts.values()),
        ),
        *(partial(write_segment, name, segment) for name, segment in _SEGMENTS.items()),
    )
    return union_segments(*extract_counts)
