"""Tests for the on-disk size of large outputs. All points, profiles and factors are synthetic."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from gasalloc import execution
from gasalloc.periods import Period
from gasalloc.plans import runs
from gasalloc.sources import sinks
from tests.tables import EXAMPLE, point, collect_sorted_tuples, write_tables

WINDOW = Period.parse("2024-01-18", "2024-02-14")
DAYS = [
    *(f"2024-01-{day}" for day in range(18, 32)),
    *(f"2024-02-{day:02}" for day in range(1, 15)),
]
PROFILES = [f"C{i}" for i in range(40)]
NUM_POINTS = 4000
NUM_POINT_DAYS = NUM_POINTS * len(DAYS)


@pytest.fixture(scope="module")
def as_if_long(spark):
    """Return a session with a low plain CSV row limit, so even small outputs are compressed."""
    session = spark.newSession()
    session.conf.set(sinks.PLAIN_CSV_ROWS_SETTING, "5")
    return session


def make_tables(points):
    """Build input tables with random daily shares and factors, so the volumes have many significant digits."""
    rng = random.Random(3)
    return EXAMPLE | {
        "delivery_points": rng.sample(points, len(points)),
        "load_profiles": [
            (profile, day, rng.random(), rng.random(), 2024)
            for profile in PROFILES
            for day in DAYS
        ],
        "weather_feed": [
            (
                "Z11",
                day.replace("-", ""),
                *series,
                "20240101000000",
                round(rng.uniform(0.7, 1.3), 4),
            )
            for day in DAYS
            for series in (("C", "WKR_18"), ("I", "WKR_11"))
        ],
    }


@pytest.fixture(scope="module")
def recurring_volumes(tmp_path_factory):
    """Write input tables with a randomly ordered registry in which each annual volume occurs eight times."""
    points = [point(str(i + 1), volume=100.0 + i // 8) for i in range(NUM_POINTS)]
    return write_tables(tmp_path_factory.mktemp("tables"), **make_tables(points))


def size(directory):
    return sum(path.stat().st_size for path in Path(directory).rglob("part-*"))


def test_detail_output_compresses_repeated_daily_volumes(
    as_if_long, recurring_volumes, tmp_path
):
    totals = runs.run_control_totals(
        as_if_long, recurring_volumes, WINDOW, output=str(tmp_path)
    )
    assert collect_sorted_tuples(
        totals.where("company = 'ALL'"), "sum(row_count)", "sum(null_smc)"
    ) == [(NUM_POINT_DAYS, 0)]
    assert size(tmp_path / "controlled_run" / "detail") < 8 * NUM_POINT_DAYS


def test_repartition_sorted_colocates_rare_keys_and_splits_skewed_keys(spark):
    session = spark.newSession()
    session.conf.set(execution.ROWS_PER_TASK_SETTING, "20000")
    skewed_df = session.range(20_000, numPartitions=1).selectExpr(
        "IF(id % 2 = 0, NULL, id % 1000) AS key"
    )
    repartitioned_df = execution.repartition_sorted(
        skewed_df, ["key"], 10, 10
    ).withColumn("task", spark_partition_id())
    repartitioned_df = execution.checkpoint(repartitioned_df)
    assert collect_sorted_tuples(repartitioned_df, "key") == collect_sorted_tuples(
        skewed_df
    )
    [(num_partitions, max_partition_rows)] = collect_sorted_tuples(
        repartitioned_df.groupBy("task").count(), "count(*)", "max(count)"
    )
    assert num_partitions == 10 and max_partition_rows < 3000
    assert (
        repartitioned_df.where("key IS NOT NULL").distinct().count()
        < 500 + num_partitions
    )


def test_initial_and_resumed_attempts_compress_unique_volumes_better_than_baseline_gzip(
    as_if_long, make_dir, tmp_path
):
    points = [point(str(i + 1), volume=100.0 + i) for i in range(NUM_POINTS)]
    result = runs.allocation_run_resume(
        as_if_long, make_dir(**make_tables(points)), WINDOW, str(tmp_path)
    )
    assert collect_sorted_tuples(result, "attempt", "detail_rows") == [
        (1, NUM_POINT_DAYS // 2),
        (2, NUM_POINT_DAYS // 2),
    ]
    for month in ("202401", "202402"):
        partition_dir = tmp_path / "resumed_run" / "detail" / f"month={month}"
        decompressed_parts = (
            gzip.decompress(path.read_bytes()) for path in partition_dir.rglob("part-*")
        )
        assert size(partition_dir) < 0.95 * sum(
            len(gzip.compress(part, 4)) for part in decompressed_parts
        )


def test_rerun_compresses_shares_repeated_across_sellers(
    as_if_long, make_dir, tmp_path
):
    points = [
        point(
            str(i + 1),
            vat=str(i // 40 + 100),
            profile=PROFILES[i % 40],
            volume=100.0 + i,
        )
        for i in range(NUM_POINTS)
    ]
    data_dir = make_dir(**make_tables(points))
    revisions = runs.allocation_rerun_late_weather(
        as_if_long, data_dir, WINDOW, output=str(tmp_path)
    )
    assert collect_sorted_tuples(revisions, "revision") == [(0.0,)] * len(DAYS)
    output_dir = tmp_path / "rerun" / "by_seller_profile"
    assert as_if_long.read.csv(str(output_dir), header=True).count() == NUM_POINT_DAYS
    assert size(output_dir) < 35 * NUM_POINT_DAYS


def test_forecast_detail_stays_small_with_higher_write_parallelism(
    spark, recurring_volumes, tmp_path
):
    session = spark.newSession()
    session.conf.set(sinks.PLAIN_CSV_ROWS_SETTING, "5")
    session.conf.set(execution.ROWS_PER_TASK_SETTING, str(NUM_POINT_DAYS // 16))
    published = runs.allocation_run_forecast(
        session, recurring_volumes, WINDOW, str(tmp_path)
    )
    [(total_volume,)] = collect_sorted_tuples(published, "sum(smc)")
    detail_dir = tmp_path / "forecast_run" / "detail"
    detail = session.read.csv(str(detail_dir), header=True)
    assert collect_sorted_tuples(detail, "count(*)", "sum(double(smc))") == [
        (NUM_POINT_DAYS, pytest.approx(total_volume, rel=1e-12))
    ]
    assert len(detail.inputFiles()) == 2 * 16 and size(detail_dir) < 8 * NUM_POINT_DAYS
