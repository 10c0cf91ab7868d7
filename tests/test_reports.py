"""Tests for reports, using tables small enough to verify by hand.

With the example's best factors of 1.5, 2, 1.25 and 1, an annual volume of 1000 on profile C1 at
station 101 is allocated 10, 12.5, 8.75 and 7.5 over the four days. On profile T1 it is allocated 5 per day.
"""

import math
from datetime import date

import pytest

from gasalloc.periods import Period
from gasalloc.plans import corrections, meters, quality, registry, streams, volumes
from gasalloc.sources.scans import MissingColumnsError
from tests.tables import (
    EXAMPLE,
    EXAMPLE_WINDOW,
    message,
    point,
    collect_sorted_tuples,
    write_csv_file,
)

JANUARY = EXAMPLE_WINDOW.months()[0]


def supplied(pdr="1", first="20200101", **fields):
    return point(pdr, first, **fields)


@pytest.fixture
def example(make_dir):
    return lambda *points, **tables: make_dir(
        **EXAMPLE | {"delivery_points": list(points)} | tables
    )


def test_measured_vs_published_deduplicates_station_zones_and_skips_unpublished_days(
    spark, example
):
    stations = [
        ("101", "101", "11", "A"),
        ("101", "101", "11", "A"),
        ("101", "101", "14", "A"),
    ]
    feed = [
        ("Z11", "20200130", "C", "WKR_18", "1", 2.0),
        ("Z14", "20200130", "C", "WKR_18", "1", 0.5),
        ("Z14", "20200131", "C", "WKR_18", "1", None),
    ]
    measured = [("A", "2020-01-30", 2.0), ("A", "2020-01-31", 2.0)]
    data_dir = example(
        supplied(), stations=stations, weather_feed=feed, observatory_weather=measured
    )
    assert collect_sorted_tuples(
        volumes.measured_vs_published_volumes(spark, data_dir, JANUARY)
    ) == [
        ("101", "11", "202001", 1, 12.5, 12.5),
        ("101", "14", "202001", 1, 5.0, 12.5),
    ]


def test_infinite_volume_is_preserved_for_weather_independent_profile(spark, example):
    data_dir = example(supplied(profile="T1", volume=math.inf), supplied("2"))
    for job, column in [
        (volumes.weather_effect_by_zone, "smc"),
        (volumes.volumes_by_series, "smc"),
        (volumes.forecast_final_imbalance, "smc_final"),
        (streams.stream_zone_volumes, "smc"),
    ]:
        assert collect_sorted_tuples(
            job(spark, data_dir, JANUARY), f"sum({column})"
        ) == [(math.inf,)]


def test_company_peak_day_can_differ_from_station_peak_day(spark, example):
    data_dir = example(supplied(), supplied("2", "20200201", vat="22", volume=400.0))
    assert collect_sorted_tuples(
        volumes.station_peak_days(spark, data_dir, EXAMPLE_WINDOW)
    ) == [
        ("101", "affiliate", date(2020, 1, 31), 12.5, 0.0, 3.5, 3.25),
        ("101", "parent", date(2020, 1, 31), 12.5, 12.5, 12.5, 9.6875),
    ]


def test_tied_sellers_share_rank_and_new_seller_has_null_previous_rank(spark, example):
    points = [
        supplied(str(i), vat=vat, profile="T1") for i, vat in enumerate(["11", "22"], 1)
    ]
    new_seller_points = [
        supplied(pdr, "20200201", vat="99", profile="T1") for pdr in ("3", "4")
    ]
    statement = volumes.seller_monthly_statement(
        spark, example(*points, *new_seller_points), EXAMPLE_WINDOW
    )
    assert collect_sorted_tuples(
        statement,
        "month",
        "int(vat_id)",
        "points",
        "smc",
        "share",
        "seller_rank",
        "previous_rank",
    ) == [
        ("202001", 11, 1, 10.0, 0.5, 1, None),
        ("202001", 22, 1, 10.0, 0.5, 1, None),
        ("202002", 11, 1, 10.0, 0.25, 2, 1),
        ("202002", 22, 1, 10.0, 0.25, 2, 1),
        ("202002", 99, 2, 20.0, 0.5, 1, None),
    ]


def test_duplicate_allocation_excess_sums_all_but_largest_row_per_point_day(
    spark, example
):
    overlapping_points = [
        supplied(),
        supplied(first="20200131", volume=400.0),
        supplied(first="20200131", volume=200.0),
    ]
    feed_with_ties = [
        *EXAMPLE["weather_feed"],
        ("Z11", "20200130", "C", "WKR_18", "20200201", 0.5),
    ]
    duplicates = quality.multiplied_allocations(
        spark,
        example(*overlapping_points, supplied("2"), weather_feed=feed_with_ties),
        JANUARY,
    )
    assert collect_sorted_tuples(duplicates) == [
        (date(2020, 1, 30), 2, 2, 2, 10.0),
        (date(2020, 1, 31), 2, 1, 2, 7.5),
    ]


def test_volume_change_decomposes_into_weather_and_registry_effects(spark, example):
    data_dir = example(
        supplied(), point_updates=[message(1, 0, first="20200101", volume=3000.0)]
    )
    # Before Jan 31, only the Jan 30 factor (0.75) was available, giving 6.25 on Jan 30 and 7.5 on Jan 31.
    assert collect_sorted_tuples(
        corrections.explain_volume_change(spark, data_dir, JANUARY, "20200131")
    ) == [("parent", "202001", 13.75, 67.5, 8.75, 45.0)]


def test_portfolio_projection_applies_observed_transition_rates(spark, example):
    retained_points = [point(pdr) for pdr in "123"]
    switching_point_rows = [
        point("4", last="20240131"),
        point("4", first="20240201", vat="22"),
    ]
    observation_period = Period.parse("20240101", "20240201")
    projected = registry.portfolio_projection(
        spark,
        example(*retained_points, *switching_point_rows),
        observation_period,
        months_ahead=2,
    )
    assert [row[2] for row in collect_sorted_tuples(projected)] == [
        3,
        2.25,
        1.6875,
        1,
        1.75,
        2.3125,
    ]


READINGS = [
    (1, "1", "A", "20200128", 90.0),
    (2, "1", "A", "20200129", 100.0),
    (3, "1", "A", "20200131", 999.0),
    (4, "1.0", None, "2020-01-31", 145.0),
    (4, "1.0", None, "2020-01-31", 145.0),
    (5, "1", "A", "20200131", -1.0),
    (6, "1", "A", "20200201", 140.0),
    (7, "1", "B", "20200202", 3.0),
    (8, "9", "C", "20200131", 0.0),
    (9, "9", "C", "20200202", 8.0),
    (10, None, "D", "20200202", 8.0),
]


def test_builds_reading_intervals_and_quarantines_invalid_readings(
    spark, example, tmp_path
):
    intervals = meters.meter_reading_intervals(
        spark, example(meter_readings=READINGS), str(tmp_path)
    )
    assert collect_sorted_tuples(
        intervals,
        "int(point_id)",
        "string(interval_from)",
        "days",
        "status",
        "measured_smc",
    ) == [
        (1, "2020-01-29", 1, "ok", 10.0),
        (1, "2020-01-30", 2, "ok", 45.0),
        (1, "2020-02-01", 1, "backwards", None),
        (1, "2020-02-02", 1, "meter_change", None),
        (9, "2020-02-01", 2, "ok", 8.0),
    ]
    quarantined = spark.read.parquet(str(tmp_path / "rejected_readings"))
    assert collect_sorted_tuples(quarantined, "reading_id", "reason") == [
        (5, "negative_total"),
        (10, "no_point_id"),
    ]


def test_rejects_readings_missing_required_column(spark, tmp_path):
    write_csv_file(
        tmp_path / "meter_readings.csv", ["reading_id", "pdr", "giorno", "lettura"], []
    )
    with pytest.raises(MissingColumnsError, match="matricola"):
        meters.meter_reading_intervals(spark, str(tmp_path))


def test_meter_adjustments_are_prorated_by_allocated_volume(spark, example, tmp_path):
    # Final weather allocates 10 and 7.5 on the two January days, so the metered 45 needs a 27.5 adjustment.
    data_dir = example(supplied(), meter_readings=READINGS)
    adjustments = meters.meter_reading_adjustments(
        spark, data_dir, EXAMPLE_WINDOW, str(tmp_path)
    )
    assert collect_sorted_tuples(
        adjustments,
        "int(point_id)",
        "day(gas_day)",
        "int(vat_id)",
        "allocated_smc",
        "adjustment_smc",
    ) == [
        (1, 30, 11, 10.0, pytest.approx(27.5 * 4 / 7)),
        (1, 31, 11, 7.5, pytest.approx(27.5 * 3 / 7)),
        (9, 1, None, 0.0, 4.0),
        (9, 2, None, 0.0, 4.0),
    ]
    excluded_intervals = spark.read.parquet(
        str(tmp_path / "meter_adjustments" / "intervals_left_out")
    )
    assert collect_sorted_tuples(excluded_intervals, "reason") == [
        ("backwards",),
        ("meter_change",),
        ("outside_window",),
    ]
    assert collect_sorted_tuples(
        meters.annual_volume_from_readings(spark, data_dir, EXAMPLE_WINDOW).drop(
            "point_id"
        )
    ) == [(2, date(2020, 1, 31), 45.0, 1.75, pytest.approx(4500 / 1.75), 1000.0)]


def test_flat_profile_best_fits_weather_independent_readings(spark, example):
    days = ["20200129", "20200130", "20200131", "20200201", "20200202"]
    totals = {"1": [0, 20, 35, 50, 65], "2": [0, 3, 6, 9, 12], "3": [0, 3, 6]}
    readings = [
        (0, pdr, "M", day, float(total))
        for pdr in totals
        for day, total in zip(days, totals[pdr])
    ]
    data_dir = example(*map(supplied, totals), meter_readings=readings)
    # With final weather, the daily shares for C1 are 1, 0.75, 0.75 and 0.75.
    fit_error = round(math.sqrt(1 - 3.25**2 / (4 * 2.6875)), 6)
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            meters.profile_fit_from_readings(spark, data_dir, EXAMPLE_WINDOW)
        )
    ] == [
        (4, "C1", 0.0, "C1", 0.0),
        (4, "C1", fit_error, "T1", 0.0),
    ]


def test_overdue_threshold_depends_on_metering_class(spark, example):
    points = [
        (pdr, "101", "11", treatment, "C1", 1.0, "20200101", "20201231")
        for pdr, treatment in zip("1234", "GGGM")
    ]
    readings = [
        (1, "1", "M", "20200126", 1.0),
        (2, "2", "M", "20200125", 1.0),
        (3, "2", "M", "20200201", -1.0),
    ]
    overdue = meters.overdue_meter_readings(
        spark, example(*points, meter_readings=readings), EXAMPLE_WINDOW
    )
    assert collect_sorted_tuples(
        overdue, "int(point_id)", "last_read", "days_overdue"
    ) == [(2, date(2020, 1, 25), 1), (3, None, 25)]
