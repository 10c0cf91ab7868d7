from datetime import date

import pytest

from gasalloc.modes import (
    ALL_SERIES,
    FINAL_SERIES,
    FORECAST_SERIES,
    Series,
    parse_mode_series,
)
from gasalloc.periods import Period


def test_period_splits_at_month_boundaries():
    months = Period.parse("20231231", "2024-03-01").months()
    assert [(period.month, period.days) for period in months] == [
        ("202312", 1),
        ("202401", 31),
        ("202402", 29),
        ("202403", 1),
    ]


def test_period_allows_single_day_and_rejects_reversed_range():
    assert Period(date.max, date.max).months() == [Period(date.max, date.max)]
    with pytest.raises(ValueError, match="reversed"):
        Period.parse("2024-01-02", "2024-01-01")


@pytest.mark.parametrize(
    ("mode", "series"),
    [
        ("best", None),
        ("cons", FINAL_SERIES),
        ("prev", FORECAST_SERIES),
        ("i_11", FORECAST_SERIES),
        ("P3_18", Series("P3", "WKR_18")),
        ("p-11", Series("P", "WKR_11")),
    ],
)
def test_parses_mode_to_series(mode, series):
    assert parse_mode_series(mode) == series


@pytest.mark.parametrize(
    "mode", ["", "foo", "CONS", "Best", "c11", "p6_11", "c_12", "p1__11"]
)
def test_rejects_unknown_mode(mode):
    with pytest.raises(ValueError, match="unknown mode"):
        parse_mode_series(mode)


def test_series_priority_orders_by_kind_then_slot():
    assert [series.priority for series in ALL_SERIES[:3] + ALL_SERIES[-1:]] == [
        11,
        12,
        21,
        82,
    ]
