"""Test sketch-based and sample-based estimates against exact results."""

import math

import pytest

from gasalloc.plans import estimates, estimates_sql
from gasalloc.sources.inputs import Inputs
from tests.compare import run_sql
from tests.hostile import generate_adversarial_tables
from tests.tables import point, collect_sorted_tuples


@pytest.fixture(params=["sf0.01", "hostile"])
def folder(request, shared_tables, hostile_dir):
    return hostile_dir if request.param == "hostile" else shared_tables(request.param)


def pair_with_exact_rows(estimates_df, query, data_dir):
    """Pair each estimate with its exact row, using the first two columns as the join key."""
    exact_by_key = {
        tuple(row.values())[:2]: row for row in run_sql(query, data_dir).to_pylist()
    }
    rows = estimates_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_by_key)
    return [(row, exact_by_key[row[:2]]) for row in rows]


def test_distinct_point_counts_are_within_three_percent(spark, folder):
    counts_df = estimates.approx_points_by_seller(spark, folder)
    for row, exact in pair_with_exact_rows(
        counts_df, estimates_sql.EXACT_POINTS_BY_SELLER, folder
    ):
        assert row.points == pytest.approx(exact["exact_points"], rel=0.03)


def test_quantiles_are_within_rank_error_tolerance(spark, folder):
    quantiles_df = estimates.approx_daily_volume_quantiles(spark, folder)
    for row, exact in pair_with_exact_rows(
        quantiles_df, estimates_sql.SORTED_DAILY_VOLUMES, folder
    ):
        volumes, count = exact["volumes"], row.row_count
        assert count == len(volumes)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count + 1)
            assert (
                volumes[max(min_rank, 1) - 1]
                <= value
                <= volumes[min(max_rank, count) - 1]
            )


def assert_close_within_budget(spark, data_dir):
    estimates_df = estimates.sampled_volume_estimate(spark, data_dir)
    sample_budget = max(
        Inputs.in_folder(spark, data_dir).raw_points().count() // 10, 10_000
    )
    for row, exact in pair_with_exact_rows(
        estimates_df, estimates_sql.EXACT_COMPANY_VOLUMES, data_dir
    ):
        assert (
            abs(row.estimated_smc - exact["exact_smc"]) <= 0.05 * exact["absolute_smc"]
        )
        assert 0 < row.sampled_rows <= sample_budget
    return estimates_df


def test_ten_percent_sample_estimate_is_deterministic_and_within_five_percent(
    spark, shared_tables
):
    first_df = assert_close_within_budget(spark, shared_tables("sf0.1"))
    rerun_df = estimates.sampled_volume_estimate(spark, shared_tables("sf0.1"))
    columns = ("company", "month", "round(estimated_smc)", "sampled_rows")
    assert collect_sorted_tuples(rerun_df, *columns) == collect_sorted_tuples(
        first_df, *columns
    )


def test_sampling_handles_many_duplicates_and_zero_volume_company(spark, make_dir):
    tables = generate_adversarial_tables()
    varied_rows = [
        point(vat="44", profile=("C1", "T1")[n % 2], volume=1.0005**n)
        for n in range(24_000)
    ]
    duplicate_rows = [
        point(vat="44", station="103", profile="C2", last="20240131", volume=9000.0)
    ] * 12_000
    zero_volume_rows = [point(vat="22", first="20240301", volume=0.0)]
    edge_case_rows = [
        row for row in tables["delivery_points"] if row[2] not in ("22.0", "33")
    ]
    assert_close_within_budget(
        spark,
        make_dir(
            **tables
            | {
                "delivery_points": varied_rows
                + duplicate_rows
                + zero_volume_rows
                + edge_case_rows
            }
        ),
    )


def test_estimate_is_exact_when_registry_fits_sample_budget(spark, hostile_dir):
    estimates_df = estimates.sampled_volume_estimate(spark, hostile_dir)
    for row, exact in pair_with_exact_rows(
        estimates_df, estimates_sql.EXACT_COMPANY_VOLUMES, hostile_dir
    ):
        assert row.estimated_smc == pytest.approx(exact["exact_smc"])
