"""Tests for the output files written by allocation runs."""

import csv
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from gasalloc import AllocationRun, cli, run_by_observatory, run_snapshot
from gasalloc.operators.extracts import cap_rows, count_rows_per_hash_bucket
from gasalloc.plans import quality, runs, runs_sql, volumes
from gasalloc.reports.quality import reconcile_outputs
from gasalloc.runs.preflight import IncompleteInputsWarning, PreflightError
from gasalloc.runs.snapshot import allocate_snapshot, write_segment_extracts
from gasalloc.sources.sinks import OutputPathConflictError
from tests.compare import assert_same_rows, run_sql
from tests.hostile import HEADER
from tests.tables import (
    EXAMPLE,
    EXAMPLE_WINDOW,
    SCHEMAS,
    point,
    collect_sorted_tuples,
    write_csv_file,
)

JANUARY = EXAMPLE_WINDOW.months()[0]
WITH_SNAPSHOT = EXAMPLE | {
    "snapshot_points": [row[:6] for row in EXAMPLE["delivery_points"]]
}


def read_output_rows(directory):
    """Read the rows of all CSV files under a directory, without using Spark."""
    return [
        row
        for path in Path(directory).rglob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def read_rows_by_partition(directory):
    """Return a Counter of rows for each non-empty partition directory, ignoring file boundaries."""
    partition_dirs = {path.parent for path in Path(directory).rglob("*.csv")}
    rows_by_partition = {
        str(partition_dir.relative_to(directory)): Counter(
            tuple(row.items()) for row in read_output_rows(partition_dir)
        )
        for partition_dir in partition_dirs
    }
    return {partition: rows for partition, rows in rows_by_partition.items() if rows}


def inject_write_failure(monkeypatch, path_suffix):
    original_write = DataFrameWriter.csv

    def write_or_fail(writer, path):
        if path.endswith(path_suffix):
            raise OSError("storage went away")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "csv", write_or_fail)


def test_cli_runs_allocation_from_csv_inputs(spark, tmp_path):
    tables = EXAMPLE | {
        "delivery_points": [*EXAMPLE["delivery_points"], point("9", last="someday")[:8]]
    }
    for table, rows in tables.items():
        header = [name.upper() for name in SCHEMAS[table].names]
        padded_rows = [(*row, *[None] * (len(header) - len(row))) for row in rows]
        write_csv_file(
            tmp_path / "in" / f"{table}.csv",
            header[::-1],
            [row[::-1] for row in padded_rows],
        )
    output_dir = tmp_path / "out"
    cli.main(
        [
            "run",
            "--data",
            str(tmp_path / "in"),
            "--window",
            "20200130",
            "20200202",
            "--output",
            str(output_dir),
        ]
    )

    assert {
        partition: sum(rows.values())
        for partition, rows in read_rows_by_partition(output_dir / "detail").items()
    } == {
        "month=202001/company=parent/bucket=y": 2,
        "month=202001/company=parent/bucket=gm": 1,
        "month=202001/company=affiliate/bucket=gm": 1,
        "month=202001/company=wholesale/bucket=gm": 2,
        "month=202002/company=parent/bucket=y": 2,
        "month=202002/company=affiliate/bucket=y": 1,
        "month=202002/company=affiliate/bucket=gm": 1,
        "month=202002/company=wholesale/bucket=gm": 1,
    }
    assert (
        sum(float(row["smc"]) for row in read_output_rows(output_dir / "by_company"))
        == 58.75
    )
    assert [
        row["data_fine"] for row in read_output_rows(output_dir / "quarantine")
    ] == ["someday"]
    [manifest] = read_output_rows(output_dir / "manifest")
    assert (manifest["start_date"], manifest["mode"], manifest["anomalous_volume"]) == (
        "2020-01-30",
        "best",
        "1200.0",
    )
    assert (
        max(
            output_dir.rglob("*.csv"), key=lambda path: path.stat().st_mtime_ns
        ).parent.name
        == "manifest"
    )


@pytest.mark.parametrize(
    ("changes", "mode", "problem"),
    [
        ({}, "p2_11", "202001, 202002.*no_series"),
        (
            {"load_profiles": EXAMPLE["load_profiles"][:3]},
            "best",
            "for 202002.*no_profiles",
        ),
        (
            {"delivery_points": [], "fallback_points": EXAMPLE["delivery_points"]},
            "c_18",
            "no_registry",
        ),
        ({"delivery_points": []}, "cons", "no_registry"),
    ],
)
def test_incomplete_inputs_fail_preflight_before_any_write(
    make_inputs, tmp_path, changes, mode, problem
):
    with pytest.raises(PreflightError, match=problem):
        AllocationRun(
            make_inputs(**EXAMPLE | changes), EXAMPLE_WINDOW, mode, str(tmp_path)
        ).publish()
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "arguments", [["20200130", "20200202", "--mode", "CONS"], ["20200202", "20200130"]]
)
def test_cli_exits_with_error_message_on_invalid_arguments(
    spark, make_dir, tmp_path, capsys, arguments
):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "run",
                "--data",
                make_dir(**EXAMPLE),
                "--output",
                str(tmp_path),
                "--window",
                *arguments,
            ]
        )
    assert capsys.readouterr().err.startswith("gasalloc: ")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("again", [AllocationRun.publish, AllocationRun.resume])
def test_run_with_different_inputs_removes_stale_outputs(make_inputs, tmp_path, again):
    AllocationRun(
        make_inputs(**EXAMPLE), EXAMPLE_WINDOW, "best", str(tmp_path / "reused")
    ).publish()
    (tmp_path / "reused" / "notes.txt").write_text("someone else's file")
    clean_inputs = make_inputs(
        **EXAMPLE | {"delivery_points": EXAMPLE["delivery_points"][:1]}
    )
    again(AllocationRun(clean_inputs, JANUARY, "best", str(tmp_path / "reused")))
    AllocationRun(clean_inputs, JANUARY, "best", str(tmp_path / "fresh")).publish()
    assert read_rows_by_partition(tmp_path / "reused") == read_rows_by_partition(
        tmp_path / "fresh"
    )
    assert (tmp_path / "reused" / "notes.txt").exists()


def test_run_does_not_overwrite_unmanaged_directory(make_inputs, tmp_path):
    unmanaged_file = Path(
        write_csv_file(tmp_path / "detail" / "theirs.csv", ["precious"], [])
    )
    with pytest.raises(OutputPathConflictError, match="detail"):
        AllocationRun(make_inputs(**EXAMPLE), JANUARY, "best", str(tmp_path)).publish()
    assert unmanaged_file.exists() and not (tmp_path / "manifest").exists()


def test_failed_rerun_invalidates_previous_manifest(make_inputs, tmp_path, monkeypatch):
    run = AllocationRun(make_inputs(**EXAMPLE), JANUARY, "best", str(tmp_path))
    run.publish()
    inject_write_failure(monkeypatch, "by_station")
    with pytest.raises(OSError):
        run.publish()
    assert read_output_rows(tmp_path / "manifest") == []


def test_resume_skips_completed_months_and_matches_uninterrupted_run(
    make_inputs, tmp_path, monkeypatch
):
    inputs = make_inputs(**EXAMPLE)
    output_dir = tmp_path / "resumed"

    def get_january_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in output_dir.glob("*/month=202001/**/*.csv")
        }

    inject_write_failure(monkeypatch, "by_company/month=202002")
    with pytest.raises(OSError):
        AllocationRun(inputs, EXAMPLE_WINDOW, "best", str(output_dir)).resume()
    monkeypatch.undo()
    mtimes_before_resume = get_january_mtimes()
    assert (
        mtimes_before_resume
        and read_output_rows(output_dir / "detail" / "month=202002")
        and not (output_dir / "manifest").exists()
    )

    assert AllocationRun(
        inputs, EXAMPLE_WINDOW, "best", str(output_dir)
    ).resume().completed == {"202001": 1, "202002": 2}
    assert get_january_mtimes() == mtimes_before_resume
    AllocationRun(inputs, EXAMPLE_WINDOW, "best", str(tmp_path / "unbroken")).publish()
    assert read_rows_by_partition(output_dir) == read_rows_by_partition(
        tmp_path / "unbroken"
    )


def test_output_reconciliation_detects_missing_row(make_inputs, tmp_path):
    run = AllocationRun(make_inputs(**EXAMPLE), JANUARY, "best", str(tmp_path))
    run.publish()
    *other_outputs, by_seller = map(
        run.read, ("detail", "by_company", "by_station", "by_seller_profile")
    )
    assert collect_sorted_tuples(
        reconcile_outputs(*other_outputs, by_seller),
        "every(balanced)",
        "sum(unknown_treatment_smc)",
    ) == [(True, 2)]
    missing_row_report = reconcile_outputs(
        *other_outputs, by_seller.where("profile != 'T1'")
    )
    assert collect_sorted_tuples(
        missing_row_report.where("NOT balanced"), "company", "day(gas_day)"
    ) == [("affiliate", 31)]


def test_manifest_reports_final_run_metrics(spark, hostile_dir):
    manifest = runs.run_manifest(spark, hostile_dir)
    expected = run_sql(runs_sql.RUN_MANIFEST_FIGURES, hostile_dir)
    assert_same_rows(manifest.select(expected.column_names), expected)
    assert None not in manifest.first()
    assert manifest.first().secondary_points_path.endswith("fallback_points.parquet")


def test_snapshot_run_rejects_named_series(make_inputs, tmp_path):
    with pytest.raises(ValueError, match="snapshot"):
        run_snapshot(
            make_inputs(**WITH_SNAPSHOT), EXAMPLE_WINDOW, "p1_11", str(tmp_path)
        )


def test_extracts_are_capped_and_filtered_by_segment(make_inputs, tmp_path):
    extra_points = [point(str(i))[:6] for i in range(100, 300)]
    inputs = make_inputs(
        **WITH_SNAPSHOT
        | {"snapshot_points": WITH_SNAPSHOT["snapshot_points"] + extra_points}
    )
    counts = write_segment_extracts(
        allocate_snapshot(inputs, EXAMPLE_WINDOW, "best"), str(tmp_path), cap=5
    )
    assert collect_sorted_tuples(counts) == [
        ("affiliate_gm", 4, 4),
        ("affiliate_y", 4, 4),
        ("all", 828, 828),
        ("parent_gm", 0, 0),
        ("parent_y", 808, 5),
        ("wholesale_gm", 4, 4),
        ("wholesale_y", 0, 0),
    ]
    extracts = read_rows_by_partition(tmp_path / "extracts")
    all_rows = extracts.pop("all")
    for segment, rows in extracts.items():
        assert rows <= all_rows
        assert {
            f"{row['company']}_{row['treatment_group'].lower()}"
            for row in map(dict, rows)
        } == {segment}


def test_observatory_run_defaults_only_weather_factor_and_preserves_previous_runs(
    make_inputs, tmp_path
):
    overrides = {
        "snapshot_points": [point("4", station="104")[:6]],
        "observatory_weather": [("A", "2020-01-30", 2.0)],
    }
    inputs = make_inputs(**EXAMPLE | overrides)
    first_result = run_by_observatory(inputs, str(tmp_path), "first")
    run_by_observatory(inputs, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        run_by_observatory(inputs, str(tmp_path), "first")
    with pytest.raises(ValueError, match="stamp"):
        run_by_observatory(inputs, str(tmp_path), "x/../..")
    assert collect_sorted_tuples(first_result, "wkr", "smc") == [(1.0, 7.5)] * 4 + [
        (2.0, 12.5)
    ]
    assert len(read_rows_by_partition(tmp_path)) == 2


def test_cli_runs_builtin_job(spark, make_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "anomaly_kpis_by_month" in capsys.readouterr().out
    command = [
        "job",
        "anomaly_kpis_by_month",
        "--data",
        make_dir(**EXAMPLE),
        "--window",
        "2020-01-30",
        "2020-01-31",
    ]
    cli.main([*command, "--result", str(tmp_path / "kpis")])
    assert [row["anomalous_volume"] for row in read_output_rows(tmp_path / "kpis")] == [
        "400.0"
    ]
    with pytest.raises(SystemExit):
        cli.main([*command, "--inbox", str(tmp_path)])
    assert "does not take --inbox" in capsys.readouterr().err


def test_builtin_job_accepts_input_override_and_mode(spark, make_dir, tmp_path):
    points_path = write_csv_file(
        tmp_path / "other.csv",
        SCHEMAS["delivery_points"].names,
        [point(first="20200101")],
    )
    command = [
        "job",
        "null_counts",
        "--data",
        make_dir(**EXAMPLE),
        "--points",
        points_path,
        "--mode",
        "prev",
    ]
    cli.main(
        [
            *command,
            "--window",
            "20200130",
            "20200131",
            "--result",
            str(tmp_path / "counts"),
        ]
    )
    assert [
        (row["company"], row["row_count"])
        for row in read_output_rows(tmp_path / "counts")
    ] == [("parent", "2")]


def test_run_parses_multiline_csv_field_and_fails_on_truncated_row(
    spark, make_dir, tmp_path, capsys
):
    header, first_row, second_row = [
        "note",
        *SCHEMAS["delivery_points"].names[:8],
    ], *EXAMPLE["delivery_points"][:1] * 2
    points_path = Path(
        write_csv_file(
            tmp_path / "points.csv",
            header,
            [("two\nlines", *first_row), ("", *second_row)],
        )
    )
    command = [
        "run",
        "--data",
        make_dir(**EXAMPLE),
        "--points",
        str(points_path),
        "--window",
        "20200130",
        "20200130",
    ]
    cli.main([*command, "--output", str(tmp_path / "whole")])
    assert [
        row["smc"] for row in read_output_rows(tmp_path / "whole" / "by_company")
    ] == ["20.0"]

    points_path.write_text(points_path.read_text() + ",3,101,11,Y,C1\n")
    with pytest.raises(SystemExit):
        cli.main([*command, "--output", str(tmp_path / "cut")])
    assert (
        ",3,101,11,Y,C1" in capsys.readouterr().err and not (tmp_path / "cut").exists()
    )


def test_final_run_control_totals_match_outputs_including_fallback_month(
    spark, make_dir, tmp_path
):
    registries = {
        "delivery_points": EXAMPLE["delivery_points"][3::2],
        "fallback_points": EXAMPLE["delivery_points"],
    }
    data_dir = make_dir(**EXAMPLE | registries)
    totals = runs.run_control_totals(
        spark, data_dir, EXAMPLE_WINDOW, "cons", str(tmp_path)
    )
    assert collect_sorted_tuples(
        totals.where("company = 'ALL'").drop("company", "bucket")
    ) == [
        ("202001", "fallback", 6, 2, 2, 29.5, 1, 400.0),
        ("202002", "primary", 2, 1, 2, 0.0, 2, 800.0),
    ]
    partition_counts = sorted(
        (*(part.partition("=")[2] for part in partition_path.split("/")), rows.total())
        for partition_path, rows in read_rows_by_partition(
            tmp_path / "controlled_run" / "detail"
        ).items()
    )
    counts = quality.segment_counts(spark, data_dir, EXAMPLE_WINDOW, "cons")
    for metrics in (totals, counts):
        assert (
            collect_sorted_tuples(
                metrics.where("company != 'ALL'"),
                "month",
                "company",
                "bucket",
                "row_count",
            )
            == partition_counts
        )
    assert collect_sorted_tuples(
        quality.null_counts(spark, data_dir, EXAMPLE_WINDOW, "cons"), "sum(null_smc)"
    ) == [(4,)]
    assert collect_sorted_tuples(
        quality.anomaly_kpis_by_month(spark, data_dir, EXAMPLE_WINDOW, "cons")
    ) == [
        ("202001", 2, 1, 400.0),
        ("202002", 2, 2, 800.0),
    ]
    assert len(read_output_rows(tmp_path / "controlled_run" / "anomalies")) == 4
    assert (
        read_output_rows(tmp_path / "controlled_run" / "manifest")[0][
            "anomalous_volume"
        ]
        == "1200.0"
    )


@pytest.mark.parametrize("job", [runs.run_manifest, volumes.gas_year_volumes])
def test_report_jobs_warn_on_incomplete_inputs(spark, make_dir, job):
    with pytest.warns(IncompleteInputsWarning, match="202001.*no_registry"):
        job(
            spark,
            make_dir(**EXAMPLE | {"delivery_points": EXAMPLE["delivery_points"][3:4]}),
            EXAMPLE_WINDOW,
        )


def test_resume_job_is_repeatable_in_same_output_directory(spark, make_dir, tmp_path):
    data_dir = make_dir(**EXAMPLE)
    for _ in range(2):
        result = runs.allocation_run_resume(
            spark, data_dir, EXAMPLE_WINDOW, str(tmp_path)
        )
        assert collect_sorted_tuples(result.select("month", "attempt").distinct()) == [
            ("202001", 1),
            ("202002", 2),
        ]


def test_reports_outcome_for_every_delivered_line(spark, make_dir, tmp_path):
    expected_by_line = {
        "1,101,11,Y,C1,1000,20200101,20201231": ("allocated", 4, 0, 38.75),
        "2,103,11,Y,C1,1000,20200202,20201231": ("anomalous", 1, 1, 0.0),
        "3,101,11,Y,ZZ,1000,20190101,20191231": ("outside_window", 0, 0, 0.0),
        "4,101,11,Y,ZZ,1000,20200101,20201231": ("unknown_profile", 0, 0, 0.0),
        "5,101,11,Y,C1,1000,20200101,": ("no_validity", 0, 0, 0.0),
        "6,101,11,Y,C1": ("shape", 0, 0, 0.0),
    }
    lines = [
        ("a.csv", line_no, text)
        for line_no, text in enumerate([HEADER, *expected_by_line], 1)
    ]
    data_dir = make_dir(**EXAMPLE, registry_lines=lines)
    line_outcomes = runs.allocate_delivered_files(
        spark, data_dir, EXAMPLE_WINDOW, output=str(tmp_path)
    )
    assert [row[2:] for row in collect_sorted_tuples(line_outcomes)] == list(
        expected_by_line.values()
    )
    assert len(read_output_rows(tmp_path / "delivered_run" / "detail")) == 5
    assert [
        row["line_no"]
        for row in read_output_rows(tmp_path / "delivered_run" / "quarantine")
    ] == ["7"]
    assert read_output_rows(tmp_path / "delivered_run" / "manifest")[0][
        "points_path"
    ].endswith("registry_lines.parquet")


@pytest.mark.parametrize("cap", [0, 7, 1500])
def test_capped_extract_is_deterministic_across_partition_counts(make_inputs, cap):
    points = [point(str(i))[:6] for i in range(100, 300)] + [point()[:6]] * 100
    feed_with_ties = EXAMPLE["weather_feed"] + [EXAMPLE["weather_feed"][1]] * 2
    inputs = make_inputs(
        **EXAMPLE | {"weather_feed": feed_with_ties}, snapshot_points=points
    )
    allocation = allocate_snapshot(inputs, EXAMPLE_WINDOW, "best")
    bucket_counts = dict(collect_sorted_tuples(count_rows_per_hash_bucket(allocation)))
    single_partition_rows, multi_partition_rows = (
        collect_sorted_tuples(
            cap_rows(
                allocation.of(allocation.points.repartition(num_partitions)),
                bucket_counts,
                cap,
            )
        )
        for num_partitions in (1, 7)
    )
    assert (
        len(single_partition_rows) == cap
        and single_partition_rows == multi_partition_rows
        and Counter(single_partition_rows)
        <= Counter(collect_sorted_tuples(allocation.days()))
    )
