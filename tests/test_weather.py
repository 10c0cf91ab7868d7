from datetime import date

import pytest

from gasalloc.operators import weather
from gasalloc.operators.intervals import expand_to_window_days
from gasalloc.periods import Period
from gasalloc.plans.defaults import WINDOW
from gasalloc.sources.inputs import Inputs
from tests.compare import assert_same_rows
from tests.tables import EXAMPLE, EXAMPLE_WINDOW, collect_sorted_tuples

ONE_DAY = Period.parse("2024-01-01", "2024-01-01")


def publication(series_type, timestamp, wkr):
    return ("Z05", "20240101", series_type, "WKR_18", timestamp, wkr)


@pytest.mark.parametrize(
    ("mode", "factors"),
    [
        ("best", [1.5, 2.0, 1.25, 1.0]),
        ("cons", [1.5, 1.0, 1.0, 1.0]),
        ("prev", [0.75, 0.5, 1.0, 1.0]),
        ("I_11", [0.75, 0.5, 1.0, 1.0]),
        ("p1_11", [1.0, 1.0, 1.25, 1.0]),
    ],
)
def test_daily_factors_match_worked_example(spark, make_inputs, mode, factors):
    days = [
        day
        for (day,) in collect_sorted_tuples(
            expand_to_window_days(spark.range(1), EXAMPLE_WINDOW), "gas_day"
        )
    ]
    assert collect_sorted_tuples(
        weather.daily_weather_factors(
            make_inputs(**EXAMPLE).feed(), EXAMPLE_WINDOW, mode
        )
    ) == [
        *(("11", day, wkr) for day, wkr in zip(days, factors, strict=True)),
        *(("12", day, 1.0) for day in days),
    ]


@pytest.mark.parametrize(
    ("rows", "factors"),
    [
        pytest.param(
            [("C", "2", 1.1), ("C", "2", 1.1), ("C", "2", None), ("C", "1", 9.0)],
            [1.0, 1.1, 1.1],
            id="ties",
        ),
        pytest.param(
            [("C", None, 1.1), ("C", "NA", 1.2), ("I", "1", 9.0)],
            [1.0],
            id="best series has no stamp",
        ),
        pytest.param(
            [("C", "2", None), ("C", "1", 9.0)], [1.0], id="latest value is null"
        ),
        pytest.param(
            [("C", "9", 1.1), ("C", "10", 9.0)], [1.1], id="stamps sort as text"
        ),
        pytest.param(
            [("c", "1", 9.0), ("X", "1", 8.0)], [1.0], id="unknown series only"
        ),
    ],
)
def test_selects_best_daily_factor(make_inputs, rows, factors):
    feed_df = make_inputs(weather_feed=[publication(*row) for row in rows]).feed()
    assert collect_sorted_tuples(
        weather.daily_weather_factors(feed_df, ONE_DAY, "best")
    ) == [("05", date(2024, 1, 1), f) for f in factors]


def test_mode_requires_timestamped_row_in_its_series(make_inputs):
    feed_df = make_inputs(
        weather_feed=[publication("C", None, 1.1), publication("P", "1", 1.1)]
    ).feed()
    weather.require_series(feed_df, ONE_DAY, "best")
    weather.require_series(feed_df, ONE_DAY, "p_18")
    with pytest.raises(weather.MissingSeriesError, match="C/WKR_18"):
        weather.require_series(feed_df, ONE_DAY, "cons")


@pytest.mark.parametrize("mode", ["best", "cons"])
def test_factors_are_independent_of_feed_partitioning(spark, hostile_dir, mode):
    feed_df = Inputs.in_folder(spark, hostile_dir).feed()
    expected_df, actual_df = (
        weather.daily_weather_factors(df, WINDOW, mode)
        for df in (feed_df, feed_df.repartition(11))
    )
    assert_same_rows(actual_df, expected_df)
