"""Test that metered days use arrays for regular points and per-day rows for hot keys. All data is synthetic."""

import math
import re

import pytest

from gasalloc.execution import materialize_to_parquet
from gasalloc.operators import readings
from gasalloc.operators.skew import HOT_KEY_SETTING, expand_by_key
from gasalloc.runs.loading import load_allocation
from gasalloc.sources.inputs import Inputs
from tests.tables import EXAMPLE, EXAMPLE_WINDOW, point, collect_sorted_tuples

POINTS = [
    *EXAMPLE["delivery_points"],
    point("1", "20200131", "20200201", vat="99", volume=-3000.0),
    point("1", "20200201", "20200202", station="102", profile="T1"),
    point("9", "20200130", "20200202", volume=math.inf),
    point("10", "20200130", "20200202", profile="G1"),
]
TABLES = EXAMPLE | {
    "delivery_points": POINTS,
    "stations": [*EXAMPLE["stations"], ("102", "102", "11", "B")],
    "weather_feed": [
        *EXAMPLE["weather_feed"],
        *[("Z11", "20200130", "C", "WKR_18", "20200201", -0.5)] * 2,
    ],
    "load_profiles": [
        *EXAMPLE["load_profiles"],
        ("T1", "2020-02-01", 0.25, 0.5, 2020),
        ("G1", "2020-01-31", None, 0.5, 2020),
        ("G1", "2020-02-02", 0.5, 0.5, 2020),
    ],
    "meter_readings": [
        (10 * point_id + i, str(point_id), "M", day, 30.0 * i)
        for point_id in range(1, 12)
        for i, day in enumerate(["20200129", "20200131", "20200202"])
    ],
}


def up_to_rounding(value):
    return (
        pytest.approx(value, rel=1e-12, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def run_metered_operator(session, data_dir, operator):
    inputs = Inputs.in_folder(session, data_dir)
    intervals_df = materialize_to_parquet(
        readings.reading_intervals(inputs.readings()), "intervals"
    )
    return operator(load_allocation(inputs, EXAMPLE_WINDOW, "cons"), intervals_df)


@pytest.mark.parametrize(
    "operator", [readings.daily_adjustments, readings.metered_annual_volumes]
)
def test_regular_path_avoids_sort_and_matches_hot_key_path(
    spark, make_dir, capsys, operator
):
    data_dir = make_dir(**TABLES)
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(HOT_KEY_SETTING, "1")
    regular_df = run_metered_operator(spark, data_dir, operator)
    regular_df.explain()
    assert not re.search("Sort|Window", capsys.readouterr().out)
    expected = collect_sorted_tuples(
        run_metered_operator(hot_key_session, data_dir, operator)
    )
    assert expected and collect_sorted_tuples(regular_df) == [
        tuple(map(up_to_rounding, row)) for row in expected
    ]


def test_key_too_large_to_expand_in_memory_uses_hot_key_path(spark):
    def make_count_transform(strategy):
        return (
            lambda df: df.groupBy("key").count().selectExpr("*", f"'{strategy}' AS way")
        )

    df = spark.range(103).selectExpr("int(id < 100) AS key")
    result_df = expand_by_key(
        df,
        "key",
        100_000,
        make_count_transform("scattered"),
        gather=make_count_transform("gathered"),
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 3, "gathered"),
        (1, 100, "scattered"),
    ]
