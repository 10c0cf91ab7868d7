"""Test that large CSV outputs are compressed without changing their rows. All delivery points are synthetic."""

import csv
import gzip
from collections import Counter
from pathlib import Path

import pytest

from gasalloc.plans.catalog import JOBS
from gasalloc.session import OPEN_FILES_SETTING
from gasalloc.sources import sinks
from tests.tables import EXAMPLE, EXAMPLE_WINDOW, collect_sorted_tuples

LARGE_OUTPUTS = {"detail", "by_seller_profile", "anomalies"}


@pytest.fixture(scope="module")
def as_if_long(spark):
    """Return a session with the CSV compression threshold lowered to five rows."""
    session = spark.newSession()
    session.conf.set(sinks.PLAIN_CSV_ROWS_SETTING, "5")
    return session


def read_output_rows(output_dir):
    """Read plain and gzipped part files without Spark into a Counter keyed by directory and row contents."""
    rows = Counter()
    for path in Path(output_dir).rglob("part-*"):
        with (gzip.open if path.suffix == ".gz" else open)(
            path, "rt", newline=""
        ) as file:
            rows.update(
                (path.parent.relative_to(output_dir).parts, *row.items())
                for row in csv.DictReader(file)
            )
    return rows


def list_compressed_datasets(output_dir):
    """Return the names of the datasets whose part files are all gzipped."""
    return {
        path.name
        for path in Path(output_dir).iterdir()
        if {part.suffix for part in path.rglob("part-*")} == {".gz"}
    }


@pytest.fixture
def run_both_ways(spark, as_if_long, make_dir, tmp_path):
    """Check that a job's output matches with and without compression; return the compressed result and directory."""

    def run(job_name, tables=EXAMPLE):
        data_dir = make_dir(**tables)
        plain_dir = tmp_path / "plain"
        compressed_dir = tmp_path / "packed"
        expected = collect_sorted_tuples(
            JOBS[job_name](
                spark, data_dir, window=EXAMPLE_WINDOW, output=str(plain_dir)
            )
        )
        result_df = JOBS[job_name](
            as_if_long, data_dir, window=EXAMPLE_WINDOW, output=str(compressed_dir)
        )
        assert expected and collect_sorted_tuples(result_df) == expected
        assert read_output_rows(compressed_dir) == read_output_rows(
            plain_dir
        ) and not list(plain_dir.rglob("*.gz"))
        return result_df, compressed_dir

    return run


def test_final_run_compresses_only_large_outputs(run_both_ways):
    _, output_dir = run_both_ways("allocation_run_final")
    assert list_compressed_datasets(output_dir / "final_run") == LARGE_OUTPUTS


@pytest.mark.parametrize(("chosen", "in_force"), [(None, "80"), ("0", "0")])
def test_partitioned_writes_use_concurrent_writers_unless_overridden(
    spark, tmp_path, chosen, in_force
):
    session = spark.newSession()
    session.conf.unset(OPEN_FILES_SETTING)
    if chosen:
        session.conf.set(OPEN_FILES_SETTING, chosen)
    df = session.range(30).selectExpr("id", "id % 3 AS part")
    assert collect_sorted_tuples(
        sinks.publish_csv(df, str(tmp_path / "rows"), ["part"])
    ) == collect_sorted_tuples(df)
    assert session.conf.get(OPEN_FILES_SETTING) == in_force


def test_million_row_observatory_output_is_compressed_by_default(
    spark, make_dir, tmp_path
):
    profiles = [
        ("C1", f"2020-{month:02}-{day:02}", 0.5, 0.25, 2020)
        for month in range(1, 13)
        for day in range(1, 29)
    ]
    points = [
        (str(point_id), "101", "11", "Y", "C1", 1000.0) for point_id in range(3000)
    ]
    data_dir = make_dir(
        **EXAMPLE | {"load_profiles": profiles, "snapshot_points": points}
    )
    result_df = JOBS["observatory_run"](spark, data_dir, "long", str(tmp_path))
    assert collect_sorted_tuples(
        result_df, "count(DISTINCT point_id, gas_day)", "sum(smc)"
    ) == [(1_008_000, 1_008_000 * 7.5)]
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("part-*")) < 1_008_000 * 10
    )


def test_control_totals_stay_uncompressed_and_match_compressed_row_counts(
    run_both_ways,
):
    totals_df, output_dir = run_both_ways("run_control_totals")
    assert list_compressed_datasets(output_dir / "controlled_run") == LARGE_OUTPUTS
    row_counts = Counter(
        partition
        for partition, *_ in read_output_rows(
            output_dir / "controlled_run" / "detail"
        ).elements()
    )
    expected = sorted(
        (*(part.partition("=")[2] for part in partition), count)
        for partition, count in row_counts.items()
    )
    assert (
        collect_sorted_tuples(
            totals_df.where("company != 'ALL'"),
            "month",
            "company",
            "bucket",
            "row_count",
        )
        == expected
    )


def test_resumed_run_compresses_months_from_both_attempts(run_both_ways):
    result_df, output_dir = run_both_ways("allocation_run_resume")
    assert list_compressed_datasets(output_dir / "resumed_run") == LARGE_OUTPUTS
    assert collect_sorted_tuples(result_df.select("month", "attempt").distinct()) == [
        ("202001", 1),
        ("202002", 2),
    ]


def test_compressed_rerun_removes_stale_uncompressed_files(
    spark, as_if_long, make_dir, tmp_path
):
    job_args = (make_dir(**EXAMPLE), EXAMPLE_WINDOW, "20200201", str(tmp_path))
    revisions = collect_sorted_tuples(
        JOBS["allocation_rerun_late_weather"](spark, *job_args)
    )
    plain_rows = read_output_rows(tmp_path)
    assert (
        collect_sorted_tuples(
            JOBS["allocation_rerun_late_weather"](as_if_long, *job_args)
        )
        == revisions
    )
    assert (
        list_compressed_datasets(tmp_path / "rerun") == LARGE_OUTPUTS
        and read_output_rows(tmp_path) == plain_rows
    )


@pytest.mark.parametrize(
    ("name", "dataset"),
    [("allocation_detail", "detail"), ("anomaly_detail", "anomalies")],
)
def test_large_standalone_output_is_compressed(run_both_ways, name, dataset):
    _, output_dir = run_both_ways(name)
    assert list_compressed_datasets(output_dir) == {dataset}


def test_compresses_full_extract_but_not_spreadsheet_extracts(run_both_ways):
    snapshot = [row[:6] for row in EXAMPLE["delivery_points"]]
    _, output_dir = run_both_ways(
        "segment_extracts", EXAMPLE | {"snapshot_points": snapshot}
    )
    assert list_compressed_datasets(output_dir / "snapshot_run" / "extracts") == {"all"}


def test_forecast_run_compresses_large_outputs_without_changing_volumes(run_both_ways):
    _, output_dir = run_both_ways("allocation_run_forecast")
    assert list_compressed_datasets(output_dir / "forecast_run") == LARGE_OUTPUTS
