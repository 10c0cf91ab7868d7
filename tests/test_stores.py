"""Test that loads into stored tables are idempotent and order-independent."""

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from gasalloc.plans import corrections_sql, reading_sql, weather_sql
from gasalloc.plans.registry import registry_compaction
from gasalloc.runs.loading import load_allocation
from gasalloc.sources.inputs import Inputs
from gasalloc.stores.deliveries import DeliveryStore
from gasalloc.stores.factors import FactorStore
from gasalloc.stores.registry import RegistryStore
from gasalloc.stores.settlement import SettlementStore
from tests.compare import assert_same_rows, run_sql
from tests.hostile import HEADER
from tests.tables import EXAMPLE, EXAMPLE_WINDOW, message, point, collect_sorted_tuples


@pytest.fixture
def hostile(spark, hostile_dir):
    return Inputs.in_folder(spark, hostile_dir)


def test_registry_merge_is_idempotent_and_order_independent(
    spark, hostile, hostile_dir, tmp_path
):
    store = RegistryStore(spark, str(tmp_path))
    updates_df = hostile.updates()
    store.initialise(hostile.points())
    for predicate in (
        "hour(changed_at) % 2 = 0",
        "hour(changed_at) % 2 = 1",
        "hour(changed_at) % 2 = 0",
    ):
        store.merge(updates_df.where(predicate))
    assert_same_rows(
        store.read(), run_sql(corrections_sql.REGISTRY_UPSERT, hostile_dir)
    )
    assert_same_rows(
        store.quarantined(), updates_df.where("rejection IS NOT NULL").distinct()
    )


def test_failed_merge_leaves_registry_unchanged(spark, make_inputs, tmp_path):
    inputs = make_inputs(
        delivery_points=[point()], point_updates=[message(1, 0, volume=5.0)]
    )
    store = RegistryStore(spark, str(tmp_path))
    store.initialise(inputs.points())
    with pytest.raises((PySparkException, Py4JJavaError), match="unreadable"):
        store.merge(
            inputs.updates().withColumn(
                "station", expr("string(raise_error('unreadable ' || station))")
            )
        )
    assert collect_sorted_tuples(
        RegistryStore(spark, str(tmp_path)).read(), "annual_volume"
    ) == [(1000.0,)]


def test_factor_merge_handles_overlapping_and_out_of_order_loads(
    spark, hostile, hostile_dir, tmp_path
):
    store = FactorStore(spark, str(tmp_path))
    raw_df = hostile.raw_feed()
    store.merge(raw_df)
    quarantined_df = store.quarantined()
    store.merge(raw_df.where("data_wkr < '20240201'"))
    assert_same_rows(
        store.read(), run_sql(weather_sql.FACTOR_TABLE_UPSERT, hostile_dir)
    )
    assert_same_rows(store.quarantined(), quarantined_df)
    assert {
        reason for (reason,) in collect_sorted_tuples(quarantined_df, "reason")
    } == {"no_zone", "no_day", "unknown_series", "no_stamp"}


def test_lines_are_ingested_exactly_once(spark, hostile, hostile_dir, tmp_path):
    lines_df = hostile.registry_lines()
    for batch_df in (lines_df.where("line_no < 7"), lines_df, lines_df):
        store = DeliveryStore(spark, str(tmp_path))
        store.load(batch_df)
    assert_same_rows(
        store.read(), run_sql(reading_sql.INGEST_REGISTRY_CSV, hostile_dir)
    )
    key_columns = ("file_name", "line_no")
    stored_keys = collect_sorted_tuples(
        store.read(), *key_columns
    ) + collect_sorted_tuples(store.quarantined(), *key_columns)
    assert sorted(stored_keys) == collect_sorted_tuples(
        lines_df.where("line_no > 1"), *key_columns
    )


def test_rejection_reason_is_first_failed_validation(spark, make_inputs, tmp_path):
    # These lines are synthetic, and the malformed ones are intentional.
    reason_by_line = {
        '"7","1,""01",,,,1e3,,': None,
        "": "blank",
        '7,"1,,,,x,x,x': "shape",
        ",,,,,x,x,": "number",
        ",,,,,,x,": "date",
    }
    lines = [
        ("good", line_no, text)
        for line_no, text in enumerate([HEADER, *reason_by_line], 1)
    ] + [("headless", 9, "")]
    store = DeliveryStore(spark, str(tmp_path))
    store.load(make_inputs(registry_lines=lines).registry_lines())
    assert collect_sorted_tuples(
        store.read(), "int(point_id)", "station", "treatment", "annual_volume"
    ) == [(7, '1,"01', "ND", 1000.0)]
    assert [
        reason
        for _, reason in collect_sorted_tuples(store.quarantined(), "line_no", "reason")
    ] == [*reason_by_line.values(), "header"][1:]


def test_restatement_overwrites_previous_restatements(spark, make_inputs, tmp_path):
    allocation = load_allocation(make_inputs(**EXAMPLE), EXAMPLE_WINDOW).where(
        "int(point_id) = 1"
    )
    reassigned_allocation = allocation.of(
        allocation.points.withColumn("vat_id", lit("other"))
    )
    store = SettlementStore(spark, str(tmp_path))
    store.settle(allocation)
    for _ in range(2):
        store.restate(reassigned_allocation)
        assert collect_sorted_tuples(store.adjustments()) == [
            ("00000000011", "202001", 22.5, 0.0, -22.5),
            ("00000000011", "202002", 16.25, 0.0, -16.25),
            ("other", "202001", 0.0, 22.5, 22.5),
            ("other", "202002", 0.0, 16.25, 16.25),
        ]
    store.restate(allocation)
    assert collect_sorted_tuples(store.adjustments(), "smc_after", "adjustment") == [
        (16.25, 0.0),
        (22.5, 0.0),
    ]


def test_compaction_accounts_for_every_row(spark, hostile, hostile_dir, tmp_path):
    [(merged_count,)] = collect_sorted_tuples(
        registry_compaction(spark, hostile_dir, output=str(tmp_path)),
        "sum(merged_rows)",
    )
    assert (
        merged_count
        + spark.read.parquet(str(tmp_path / "compaction" / "quarantine")).count()
        == hostile.points().count()
    )


def test_merging_one_message_writes_one_row(spark, make_inputs, tmp_path):
    points = [point(str(i)) for i in range(1, 1001)]
    inputs = make_inputs(
        delivery_points=points, point_updates=[message(1, 0, volume=5.0)]
    )
    store = RegistryStore(spark, str(tmp_path))
    store.initialise(inputs.points())
    existing_files = set(tmp_path.rglob("*.parquet"))
    store.merge(inputs.updates())
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.rglob("*.parquet")) - existing_files
        )
        == 1
    )
    assert collect_sorted_tuples(store.read(), "count(*)", "min(annual_volume)") == [
        (1000, 5.0)
    ]
