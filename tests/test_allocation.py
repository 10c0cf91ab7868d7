"""Test the allocation against a hand-calculated example, and its optimised paths against the point-day rows."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from gasalloc.operators import aggregates
from gasalloc.operators.anomalies import (
    anomalous_months,
    anomaly_kpis,
    find_anomalies,
    run_anomaly_total,
)
from gasalloc.operators.registry import UncoveredMonthError, registry_with_fallback
from gasalloc.periods import Period
from gasalloc.plans.defaults import WINDOW
from gasalloc.runs.loading import (
    load_allocation,
    load_company_allocation,
    load_run_allocation,
)
from gasalloc.runs.preflight import IncompleteInputsWarning
from gasalloc.sources.inputs import Inputs
from tests.compare import assert_same_rows
from tests.tables import (
    EXAMPLE,
    EXAMPLE_WINDOW,
    point,
    collect_sorted_tuples,
    write_tables,
)

QUARTER = Period.parse("2024-01-01", "2024-03-31")


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("example"), **EXAMPLE)
    return load_company_allocation(Inputs.in_folder(spark, data_dir), EXAMPLE_WINDOW)


@pytest.fixture(scope="module")
def hostile(spark, hostile_dir):
    return load_company_allocation(Inputs.in_folder(spark, hostile_dir), WINDOW)


def test_detail_matches_worked_example(example):
    assert collect_sorted_tuples(
        example.days(), "int(point_id)", "dayofyear(gas_day)", "company", "smc"
    ) == [
        (1, 30, "parent", 10.0),
        (1, 31, "parent", 12.5),
        (1, 32, "parent", 8.75),
        (1, 33, "parent", 7.5),
        (2, 31, "affiliate", 10.0),
        (2, 32, "affiliate", 10.0),
        (3, 30, "wholesale", None),
        (3, 31, "wholesale", None),
        (4, 33, "wholesale", None),
        (5, 30, "parent", 2.0),
        (6, 32, "affiliate", None),
    ]


@pytest.mark.parametrize(
    ("aggregate", "rows", "smc"),
    [
        (aggregates.aggregate_by_company, 7, 58.75),
        (aggregates.aggregate_by_station, 8, 60.75),
        (
            lambda allocation: aggregates.aggregate_by_station(
                allocation, per_company=False
            ),
            7,
            60.75,
        ),
        (aggregates.aggregate_by_seller_profile, 8, 60.75),
    ],
)
def test_aggregates_match_worked_example(example, aggregate, rows, smc):
    assert collect_sorted_tuples(
        aggregate(example), "count(*)", "count(smc)", "sum(smc)"
    ) == [(rows, rows, smc)]


def test_anomalies_match_worked_example(example):
    kpis_df = anomaly_kpis(anomalous_months(example))
    assert collect_sorted_tuples(kpis_df) == [
        ("202001", 2, 1, 400.0),
        ("202002", 2, 2, 800.0),
    ]
    assert collect_sorted_tuples(run_anomaly_total(kpis_df)) == [(1200.0, 2400.0)]
    assert collect_sorted_tuples(run_anomaly_total(kpis_df.limit(0))) == [(0.0, 0.0)]


def test_pooled_totals_match_point_day_totals(hostile):
    group_keys = ("vat_id", "zone", "profile", "gas_day")
    measures = (*aggregates.MEASURES, "row_count")
    daily_df = hostile.days().withColumn("row_count", lit(1))
    assert_same_rows(
        *(
            aggregates.sum_measures(df, group_keys, measures)
            for df in (hostile.pooled("vat_id"), daily_df)
        )
    )


def test_monthly_totals_match_point_day_totals(hostile):
    group_keys = ("point_id", "zone", "month")
    measures = ("smc", "row_count", "null_wkr_rows", "anomaly_rows")
    daily_df = hostile.days().selectExpr(
        "*",
        "1 AS row_count",
        "int(wkr IS NULL) AS null_wkr_rows",
        "int(smc IS NULL) AS anomaly_rows",
    )
    assert_same_rows(
        *(
            aggregates.sum_measures(df, group_keys, measures)
            for df in (hostile.months(), daily_df)
        )
    )


def test_anomalous_days_match_point_days_with_null_volume(hostile):
    assert_same_rows(
        hostile.anomalous_days().select(hostile.days().columns),
        hostile.days().where("smc IS NULL"),
    )
    assert_same_rows(
        anomaly_kpis(find_anomalies(hostile.days())),
        anomaly_kpis(anomalous_months(hostile)),
    )


@pytest.mark.parametrize("wild", [1e300, float("inf")])
def test_extreme_weather_factor_outside_validity_period_does_not_affect_volumes(
    make_inputs, wild
):
    inputs = make_inputs(
        delivery_points=[
            point("1", last="20240102"),
            point("2", first="20240104"),
            point("3", "20240104", "20240105"),
        ],
        load_profiles=[
            ("C1", f"2024-01-0{day}", 0.5, 0.25, 2024) for day in range(1, 7)
        ],
        weather_feed=[("11", "20240103", "C", "WKR_18", "1", wild)],
        stations=EXAMPLE["stations"],
    )
    volumes_df = (
        load_allocation(inputs, QUARTER).months().groupBy("point_id").sum("smc")
    )
    assert [smc for _, smc in collect_sorted_tuples(volumes_df)] == [15.0, 22.5, 15.0]


def test_fallback_applies_only_to_months_without_primary_rows(make_inputs):
    inputs = make_inputs(
        delivery_points=[
            point("1", last="20240110", profile="unknown"),
            point("2", "20240320", "20240310"),
        ],
        fallback_points=[point("3", "20200101", "99991231")],
        load_profiles=[
            ("C1", f"2024-0{month}-15", 0.5, 0.25, 2024) for month in (1, 2, 3)
        ],
    )
    registry_df = registry_with_fallback(inputs.points(), inputs.fallback(), QUARTER)
    assert collect_sorted_tuples(
        registry_df, "month", "source", "valid_from", "valid_to"
    ) == [
        ("202401", "primary", date(2024, 1, 1), date(2024, 1, 10)),
        ("202402", "fallback", date(2024, 2, 1), date(2024, 2, 29)),
        ("202403", "primary", date(2024, 3, 20), date(2024, 3, 10)),
    ]
    with pytest.warns(IncompleteInputsWarning):
        allocation = load_run_allocation(inputs, QUARTER, "cons")
    assert collect_sorted_tuples(allocation.days(), "int(point_id)", "month") == [
        (3, "202402")
    ]


def test_registry_error_lists_uncovered_months(make_inputs):
    inputs = make_inputs(
        delivery_points=[point(first="20240201", last="20240201")],
        fallback_points=[point(last=None)],
    )
    with pytest.raises(UncoveredMonthError, match="202401, 202403"):
        registry_with_fallback(inputs.points(), inputs.fallback(), QUARTER)
