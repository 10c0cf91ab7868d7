"""Test streaming jobs with failures, restarts and late or duplicate rows."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gasalloc.plans import allocation_sql, streams, streams_sql
from gasalloc.plans.defaults import WINDOW
from gasalloc.runs.loading import load_allocation, load_basis
from gasalloc.sources.inputs import Inputs
from gasalloc.streaming.corrections import (
    CorrectionBursts,
    HourlyCounts,
    RegistryState,
    UpdateAlerts,
)
from gasalloc.streaming.registry import CompanyVolumes
from gasalloc.streaming.weather import DailyFactors, ForecastDeviations, ZoneVolumes
from tests.compare import assert_same_rows, run_sql
from tests.hostile import generate_adversarial_tables
from tests.tables import message, collect_sorted_tuples, write_table

CASES = [
    (
        DailyFactors,
        lambda inputs: [WINDOW],
        "weather_feed",
        streams_sql.STREAM_BEST_FACTORS,
    ),
    (
        ZoneVolumes,
        lambda inputs: [load_allocation(inputs, WINDOW, None)],
        "weather_feed",
        streams_sql.STREAM_ZONE_VOLUMES,
    ),
    (
        ForecastDeviations,
        lambda inputs: [],
        "weather_feed",
        streams_sql.STREAM_FORECAST_DEVIATIONS,
    ),
    (
        CompanyVolumes,
        lambda inputs: [load_basis(inputs, WINDOW), inputs.companies()],
        "delivery_points",
        streams_sql.STREAM_COMPANY_VOLUMES,
    ),
    (
        RegistryState,
        lambda inputs: [],
        "point_updates",
        streams_sql.STREAM_REGISTRY_STATE,
    ),
    (
        HourlyCounts,
        lambda inputs: [],
        "point_updates",
        streams_sql.STREAM_UPDATE_COUNTS,
    ),
    (
        UpdateAlerts,
        lambda inputs: [inputs.stations(), inputs.profiles()],
        "point_updates",
        streams_sql.STREAM_UPDATE_ALERTS,
    ),
    (
        CorrectionBursts,
        lambda inputs: [],
        "point_updates",
        streams_sql.STREAM_CORRECTION_BURSTS,
    ),
]


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that atomically writes rows to a new file in the inbox and returns the inbox path."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_to_inbox(table, rows):
        write_table(tmp_path / "incoming.parquet", table, rows)
        (tmp_path / "incoming.parquet").rename(
            inbox / f"{len(list(inbox.iterdir()))}.parquet"
        )
        return str(inbox)

    return write_to_inbox


@pytest.mark.parametrize(
    ("kind", "extras", "table", "statement"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, hostile_dir, tmp_path, deliver, kind, extras, table, statement
):
    job_args = (
        spark,
        str(tmp_path / "job"),
        *extras(Inputs.in_folder(spark, hostile_dir)),
    )
    rows = generate_adversarial_tables()[table]

    class FailAfterWriteJob(kind):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("lost before the checkpoint")

    deliver(table, rows[0::3])
    with pytest.raises(StreamingQueryException, match="lost before"):
        FailAfterWriteJob(*job_args).catch_up(
            deliver(table, rows[1::3]), files_per_batch=1
        )
    restarted_job = kind(*job_args)
    restarted_job.catch_up(deliver(table, rows[2::3]), files_per_batch=1)

    assert_same_rows(restarted_job.result(), run_sql(statement, hostile_dir))
    if kind is CompanyVolumes:
        assert_same_rows(
            restarted_job.anomalies.read().drop("month"),
            run_sql(allocation_sql.ANOMALY_DETAIL, hostile_dir),
        )


@pytest.mark.parametrize(
    ("kind", "extras", "table", "statement"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_missing_column_fails_job_before_writing_data(
    spark, hostile_dir, tmp_path, kind, extras, table, statement
):
    job = kind(
        spark, str(tmp_path / "job"), *extras(Inputs.in_folder(spark, hostile_dir))
    )
    full_table = pq.read_table(f"{hostile_dir}/{table}.parquet")
    missing_column = kind.schema.names[-1]
    (inbox := tmp_path / "in box").mkdir()
    pq.write_table(full_table.drop_columns(missing_column), inbox / "bad.parquet")
    with pytest.raises(
        StreamingQueryException,
        match=f"bad.parquet lacks the required columns: {missing_column}",
    ):
        job.catch_up(str(inbox))
    assert not list((tmp_path / "job").rglob("*.parquet"))

    if kind in (DailyFactors, ForecastDeviations):
        pq.write_table(full_table, inbox / "bad.parquet")
        assert_same_rows(job.catch_up(str(inbox)), run_sql(statement, hostile_dir))


def test_deviation_is_emitted_and_retracted_as_revisions_arrive(
    spark, tmp_path, deliver
):
    job = ForecastDeviations(spark, str(tmp_path / "job"))
    for series_type, slot, timestamp, wkr, expected in [
        ("C", "WKR_18", "2", 1.2, []),
        ("I", "WKR_11", "1", 1.0, [(0.2,)]),
        ("C", "WKR_18", "1", 1.0, [(0.2,)]),
        ("C", "WKR_18", "3", 1.05, []),
    ]:
        job.catch_up(
            deliver(
                "weather_feed", [("05", "20240101", series_type, slot, timestamp, wkr)]
            )
        )
        assert collect_sorted_tuples(job.result(), "deviation") == expected


def test_late_message_merges_two_bursts(spark, tmp_path, deliver):
    job = CorrectionBursts(spark, str(tmp_path / "job"))
    job.catch_up(deliver("point_updates", [message(1, 0), message(2, 60)]))
    assert collect_sorted_tuples(job.result(), "messages") == [(1,), (1,)]
    job.catch_up(deliver("point_updates", [message(3, 30), message(1, 0)]))
    assert collect_sorted_tuples(job.result(), "burst_end", "messages") == [
        (datetime(2024, 1, 1, 1), 3)
    ]


def test_stale_message_does_not_overwrite_tombstone(spark, tmp_path, deliver):
    job = RegistryState(spark, str(tmp_path / "job"))
    job.catch_up(deliver("point_updates", [message(1, 10, "D"), message(3, 20, "u")]))
    job.catch_up(deliver("point_updates", [message(2, 5), message(3, 20, "u")]))
    assert collect_sorted_tuples(job.result(), "update_id", "deleted", "station") == [
        (1, True, None)
    ]
    assert collect_sorted_tuples(job.quarantine.read(), "update_id", "rejection") == [
        (3, "unknown_action")
    ]


def test_predefined_job_processes_inbox_incrementally_across_runs(
    spark, tmp_path, deliver
):
    def run_job():
        return streams.stream_update_counts(
            spark, str(tmp_path), inbox=str(tmp_path / "inbox"), output=str(tmp_path)
        )

    with pytest.raises(ValueError, match="no result yet"):
        run_job()
    deliver("point_updates", [message(1, 0, late_hours=24)])
    assert collect_sorted_tuples(run_job(), "messages", "late") == [(1, 0)]
    deliver(
        "point_updates", [message(1, 0, late_hours=24), message(2, 59, late_hours=25)]
    )
    assert collect_sorted_tuples(run_job(), "messages", "late") == [(2, 1)]
    assert collect_sorted_tuples(run_job(), "messages", "late") == [(2, 1)]


def test_running_job_processes_new_files(spark, tmp_path, deliver):
    job = RegistryState(spark, str(tmp_path / "job"))
    inbox = deliver("point_updates", [message(1, 0, pdr="1")])
    query = job.start(inbox, every="100 milliseconds")
    try:
        query.processAllAvailable()
        deliver("point_updates", [message(2, 0, pdr="2")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.result(), "update_id") == [(1,), (2,)]


def test_job_cannot_resume_with_different_window_or_mode(spark, tmp_path):
    DailyFactors(spark, str(tmp_path), WINDOW)
    for window, mode in ((WINDOW.months()[0], "best"), (WINDOW, "cons")):
        with pytest.raises(
            ValueError, match="was built for 2024-01-15 to 2024-03-10 in mode best"
        ):
            DailyFactors(spark, str(tmp_path), window, mode)


def test_replay_rejects_folder_with_existing_job_state(spark, make_inputs, tmp_path):
    job = RegistryState(spark, str(tmp_path))
    raw_df = make_inputs(point_updates=[message(1, 0)]).raw_updates()
    assert job.replay(raw_df, deliveries=1).count() == 1
    with pytest.raises(ValueError, match="holds a job"):
        job.replay(raw_df)
