"""Test the code paths for large or skewed inputs by forcing them on small data, and check the main query plans."""

import random
import re
import statistics
from dataclasses import replace
from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count_distinct,
    expr,
    sort_array,
    spark_partition_id,
)

from gasalloc import execution
from gasalloc.operators import aggregates, readings
from gasalloc.operators.aliases import resolve_aliases
from gasalloc.operators.components import connected_components
from gasalloc.operators.medians import exact_medians
from gasalloc.operators.sites import link_point_codes
from gasalloc.operators.skew import HOT_KEY_SETTING, skew_join
from gasalloc.operators.weather import daily_factor_counts
from gasalloc.plans.catalog import JOBS
from gasalloc.plans.defaults import WINDOW
from gasalloc.reports.quality import multiplied_allocations
from gasalloc.reports.volumes import get_top_points
from gasalloc.runs.loading import load_company_allocation
from gasalloc.runs.observatory import allocate_by_observatory
from gasalloc.sources.inputs import Inputs
from tests.compare import REFERENCE_QUERIES, assert_same_rows, run_sql
from tests.tables import EXAMPLE, EXAMPLE_WINDOW, point, collect_sorted_tuples

JOBS_WITH_LARGE_SCALE_PATHS = [
    "aggregate_by_station",
    "anomaly_detail",
    "linked_point_codes",
    "meter_reading_adjustments",
    "multiplied_allocations",
    "registry_as_of",
    "registry_csv_audit",
    "registry_update_history",
    "snapshot_vs_interval_volumes",
    "weather_revision_stats",
]


@pytest.fixture(scope="module")
def inputs(spark, hostile_dir):
    return Inputs.in_folder(spark, hostile_dir)


@pytest.fixture(scope="module")
def allocation(inputs):
    return load_company_allocation(inputs, WINDOW)


@pytest.fixture(scope="module")
def as_if_huge(spark):
    """Return a session with broadcast joins disabled and a very low hot-key threshold."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "4")
    session.conf.set(execution.BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(as_if_huge, how):
    skewed_df = as_if_huge.range(0, 90, 1, 6).selectExpr(
        "element_at(array(-1, -2, NULL, id), int(id % 4) + 1) AS key"
    )
    lookup_df = as_if_huge.createDataFrame(
        [(-1, "a"), (-1, "b"), (3, "c"), (None, "d"), (500, "e")],
        "key long, value string",
    )
    assert collect_sorted_tuples(
        skew_join(skewed_df, execution.pin(lookup_df), ["key"], how)
    ) == collect_sorted_tuples(skewed_df.join(lookup_df, "key", how))


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "2000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(0, 64_000, 1, 32).selectExpr("IF(id < 0, id, 0) AS id")
    large_lookup = execution.CheckpointedTable(
        session.range(3), count=3, is_small=False
    )
    partition_counts_df = (
        skew_join(skewed_df, large_lookup, ["id"])
        .select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    [(max_partition_rows, total_rows)] = collect_sorted_tuples(
        partition_counts_df, "max(count)", "sum(count)"
    )
    assert total_rows == 64_000 and max_partition_rows < total_rows / 3


def test_multi_pass_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        "spread": [(rng.gauss(0, 1), rng.randint(1, 3)) for _ in range(3000)],
        "clumped": [(rng.random() * 1e-9, 1) for _ in range(500)]
        + [(700.0, 1), (-700.0, 1)],
        "two": [(1.0, 50), (2.0, 50)],
        "equal": [(3.0, 1)] * 7,
    }
    rows = [(key, *pair) for key, pairs in groups.items() for pair in pairs]
    values_df = execution.materialize_to_parquet(
        spark.createDataFrame(rows, "key string, value double, weight long"), "values"
    )
    assert dict(
        collect_sorted_tuples(
            exact_medians(values_df, "key", sortable=2), "key", "median"
        )
    ) == {
        key: statistics.median(value for value, weight in pairs for _ in range(weight))
        for key, pairs in groups.items()
    }


@pytest.mark.parametrize(
    "chain",
    [random.Random(2).sample(range(300), 300), range(300)],
    ids=["shuffled", "ascending"],
)
def test_connected_components_handles_long_chain_star_and_cycle(spark, chain):
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1300))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_tuples(members_df, "nodes") == [
        ([-3, -2, -1],),
        (list(range(300)),),
        (list(range(1000, 1300)),),
    ]


def test_point_codes_sharing_a_meter_link_to_one_site(spark):
    readings_df = spark.range(1, 20_001).selectExpr(
        "lpad(id, 14, '0') AS point_id", "IF(id % 3 = 0, 'hub', NULL) AS meter"
    )
    site_counts_df = (
        link_point_codes(readings_df)
        .groupBy("site_codes", "site_meters")
        .agg(F.count("*"), count_distinct("site_id"))
    )
    assert collect_sorted_tuples(site_counts_df) == [
        (1, 0, 13_334, 13_334),
        (6666, 1, 6666, 1),
    ]


def test_resolves_long_alias_chains_and_detects_cycles(spark):
    links = [(f"s{n}", f"s{max(n - 1, 0)}", "05") for n in range(70)]
    links += [(f"l{n}", f"l{(n + 1) % 33}", "05") for n in range(40)]
    resolved_df = resolve_aliases(
        spark.createDataFrame(
            links, "station string, physical_station string, zone string"
        )
    )
    expected = (
        [(None, "loop")] * 40
        + [(0, "physical")]
        + [(n, "resolved") for n in range(1, 70)]
    )
    assert collect_sorted_tuples(resolved_df, "hops", "status") == expected


def test_large_row_replication_spans_multiple_partitions(spark):
    replicated_df = execution.replicate_rows(
        spark.createDataFrame([("a", 1), ("b", 400_001)], "code string, n long"), "n"
    )
    counts = collect_sorted_tuples(
        replicated_df.withColumn("task", spark_partition_id())
        .groupBy("code")
        .agg(F.count("*"), count_distinct("task"))
    )
    assert [row[:2] for row in counts] == [("a", 1), ("b", 400_001)]
    assert counts[1][2] > 1


def test_tied_publications_aggregate_to_one_row_with_count(make_inputs):
    duplicates = [("Z11", "20200202", "C", "WKR_18", "1", 1.0)] * 50_000
    tied_allocation = load_company_allocation(
        make_inputs(**EXAMPLE | {"weather_feed": duplicates}), EXAMPLE_WINDOW
    )
    assert tied_allocation.basis.factors.count == EXAMPLE_WINDOW.days
    assert collect_sorted_tuples(
        aggregates.aggregate_by_company(tied_allocation).where("day(gas_day) = 2"),
        "smc",
    ) == [(7.5 * len(duplicates),)]


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_SCALE_PATHS)
def test_results_match_reference_with_shuffle_joins_and_hot_keys(
    as_if_huge, hostile_dir, name
):
    assert_same_rows(
        JOBS[name](as_if_huge, hostile_dir),
        run_sql(REFERENCE_QUERIES[name], hostile_dir),
    )


def test_table_above_broadcast_limit_uses_shuffle_join(as_if_huge, hostile_dir, plan):
    assert "Broadcast" not in plan(
        load_company_allocation(
            Inputs.in_folder(as_if_huge, hostile_dir), WINDOW
        ).months()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_registry_scan_uses_column_pruning_and_predicate_pushdown(allocation, plan):
    query_plan = plan(aggregates.aggregate_by_company(allocation), "formatted")
    assert re.search(
        r"PushedFilters: .*LessThan\(data_inizio.*GreaterThanOrEqual\(data_fine",
        query_plan,
    )
    assert "ReadSchema: struct<station:string,piva" in query_plan


@pytest.mark.parametrize(
    "rows",
    [lambda allocation: allocation.days(), aggregates.aggregate_by_seller_profile],
)
def test_daily_rows_are_never_shuffled(allocation, plan, rows):
    after_expansion, _ = plan(rows(allocation)).split("BroadcastHashJoin [profile")
    assert not re.search(r"\bExchange", after_expansion)


def test_monthly_volumes_need_no_shuffle(allocation, plan):
    assert not re.search(r"\bExchange", plan(allocation.months()))


def test_rankings_apply_window_group_limit_before_shuffle(inputs, allocation, plan):
    factors_plan = plan(daily_factor_counts(inputs.feed(WINDOW), WINDOW, "best"))
    assert factors_plan.count("FileScan") == 1
    assert re.search(
        r"WindowGroupLimit .*Partial", factors_plan.rpartition("Exchange")[2]
    )
    assert re.search(
        r"WindowGroupLimit .*Partial", plan(get_top_points(allocation, 10))
    )


def test_overlap_and_meter_queries_do_not_shuffle_point_days(inputs, allocation, plan):
    intervals_df = execution.materialize_to_parquet(
        readings.reading_intervals(inputs.readings()), "intervals"
    )
    for df in (
        multiplied_allocations(allocation),
        readings.daily_adjustments(allocation, intervals_df),
        readings.metered_annual_volumes(allocation, intervals_df),
    ):
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan(df))
        )
        assert [keys for keys in shuffle_keys if "point_id" in keys] == ["point_id"]


def count_rows_per_partition(df):
    return [
        count
        for (count,) in collect_sorted_tuples(
            df.groupBy(spark_partition_id()).count(), "count"
        )
    ]


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(execution.ROWS_PER_TASK_SETTING, "20000")
    return session


def test_partitions_are_sized_by_output_point_days(small_tasks, make_dir):
    profiles = [
        ("C1", str(date(2024, 1, 1) + timedelta(days=day)), 0.1, 0.1, 2024)
        for day in range(366)
    ]
    points = [point(str(i)) for i in range(2000)]
    tables = {
        "load_profiles": profiles,
        "delivery_points": points * 4,
        "snapshot_points": [row[:6] for row in points],
    }
    inputs = Inputs.in_folder(small_tasks, make_dir(**EXAMPLE | tables))
    allocation = load_company_allocation(inputs, WINDOW)
    repartitioned = allocation.of(
        execution.materialize_to_parquet(allocation.points.repartition(100), "splits")
    )
    for daily_df, expected_count in (
        (repartitioned.days(), 8000 * WINDOW.days),
        (allocate_by_observatory(inputs), 2000 * 366),
    ):
        partition_sizes = count_rows_per_partition(daily_df)
        assert (
            sum(partition_sizes) == expected_count
            and 15_000 < min(partition_sizes)
            and max(partition_sizes) < 25_000
        )


def test_large_tied_factor_expansion_spans_many_partitions(small_tasks, make_inputs):
    inputs = make_inputs(
        **EXAMPLE | {"delivery_points": EXAMPLE["delivery_points"][:1]}
    )
    allocation = load_company_allocation(
        replace(inputs, spark=small_tasks), EXAMPLE_WINDOW
    )
    tied_factors_df = allocation.basis.factors.rows.withColumn(
        "factor_rows", expr("IF(day(gas_day) = 1, 500000L, 1L)")
    )
    partition_sizes = count_rows_per_partition(
        allocation.on_basis(factors=execution.pin(tied_factors_df)).days()
    )
    assert sum(partition_sizes) == 500_003 and max(partition_sizes) < 25_000


@pytest.mark.parametrize("condition", ["true", "id < 0", "false"])
def test_table_is_checkpointed_and_measured_in_one_job(spark, condition):
    columns = [
        "id",
        "repeat('é', id) AS text",
        "struct(nullif('a', 'a'), id) AS pair",
        "sequence(0, id) AS items",
    ]
    df = spark.range(50, numPartitions=3).selectExpr(*columns).where(condition)

    def checkpoint_in_job_group():
        spark.sparkContext.setJobGroup(condition, "pinning")
        return execution.pin(df)

    [checkpointed] = execution.run_concurrently(spark, checkpoint_in_job_group)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(condition)) <= 1
    assert checkpointed.count == execution.pin(df.distinct()).count == df.count()


@pytest.mark.parametrize("size_up", [execution.pin, execution.measure])
def test_broadcast_limit_is_enforced_at_exact_byte_boundary(spark, size_up):
    session = spark.newSession()
    session.conf.set(execution.BROADCAST_LIMIT_SETTING, str(10 * (16 + 16 + 100)))
    dfs = (
        session.range(10).selectExpr(
            f"repeat('x', 100 + int(id < {extra_bytes})) AS text"
        )
        for extra_bytes in (0, 1)
    )
    assert [size_up(df).is_small for df in dfs] == [True, False]
