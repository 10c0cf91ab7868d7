from collections import defaultdict
from datetime import timedelta

import pytest

from gasalloc.functions.cleaning import MISSING_POINT_ID
from gasalloc.plans import common_sql
from gasalloc.plans.registry import registry_auto_repair, registry_repair_impact
from tests.compare import assert_same_rows, run_sql
from tests.tables import EXAMPLE, point, collect_sorted_tuples

LOOKUPS = {name: EXAMPLE[name] for name in ("stations", "load_profiles")}


def make_january_point(pdr, start_day, end_day, **fields):
    return point(pdr, f"202401{start_day:02d}", f"202401{end_day:02d}", **fields)


@pytest.fixture(scope="module")
def repaired(spark, hostile_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("repair")
    return (
        registry_auto_repair(spark, hostile_dir, output=str(output_dir)),
        output_dir / "repaired_registry",
    )


def test_repairs_overlaps_gaps_and_reversed_dates(spark, make_dir):
    rows = [
        *(
            make_january_point("1", 1, 10, vat="1"),
            make_january_point("1", 8, 12, vat="2"),
            make_january_point("1", 20, 25, vat="3"),
        ),
        *(
            make_january_point("2", 1, 31, vat="1"),
            make_january_point("2", 10, 15, vat="2"),
        ),
        *(
            make_january_point("3", 1, 31, vat="1", volume=None),
            make_january_point("3", 1, 5, vat="2"),
            make_january_point("3", 9, 6, vat="3"),
        ),
        *(
            point("4", last=None, vat="1"),
            make_january_point("4", 5, 20, vat="2"),
            point("4", "20240110", "soon", vat="3"),
        ),
    ]
    result = registry_auto_repair(spark, make_dir(delivery_points=rows, **LOOKUPS))
    assert collect_sorted_tuples(
        result,
        "int(point_id)",
        "day(valid_from)",
        "day(valid_to)",
        "int(vat_id)",
        "repairs",
    ) == [
        (1, 1, 7, 1, "overlap_cut"),
        (1, 8, 19, 2, "gap_closed"),
        (1, 20, 25, 3, None),
        (2, 1, 9, 1, "overlap_cut"),
        (2, 10, 15, 2, None),
        (2, 16, 31, 1, "resumed"),
        (3, 1, 5, 1, "annual_volume_filled,duplicates_dropped,overlap_cut"),
        (3, 6, 9, 3, "dates_swapped"),
        (3, 10, 31, 1, "annual_volume_filled,resumed"),
        (4, 1, 4, 1, "end_filled"),
        (4, 5, 9, 2, "overlap_cut"),
        (4, 10, 20, 3, "end_filled"),
    ]


def test_values_are_recoded_or_filled_from_highest_priority_record(spark, make_dir):
    data_dir = make_dir(
        delivery_points=[
            point("1", station="104", profile="c1 "),
            point("2", station="0102.0", volume=0.0),
            point("3", station="999", profile=None, volume=-5.0),
            point("4", station="999"),
            point("5", last="never"),
            point(None, profile="ZZ"),
        ],
        snapshot_points=[
            point("3", station=None, profile="T1", volume=7.0)[:6],
            point(None)[:6],
        ],
        fallback_points=[
            point("3", "20200101", station="102", volume=9.0),
            point("3", "20210101", station="103"),
        ],
        **LOOKUPS,
    )
    columns = (
        "int(point_id)",
        "station",
        "profile",
        "annual_volume",
        "repairs",
        "problem",
    )
    assert collect_sorted_tuples(registry_auto_repair(spark, data_dir), *columns) == [
        (0, "101", "ZZ", 1000.0, None, "no_profile"),
        (1, "101", "C1", 1000.0, "station_recoded,profile_recoded", None),
        (2, "102", "C1", 0.0, "station_recoded", None),
        (
            3,
            "103",
            "T1",
            7.0,
            "station_filled,profile_filled,annual_volume_filled",
            None,
        ),
        (4, "999", "C1", 1000.0, None, "no_station"),
        (5, "101", "C1", 1000.0, None, "no_validity"),
    ]


def test_repaired_intervals_cover_original_range_without_gaps_or_overlaps(
    repaired, hostile_dir
):
    def group_intervals_by_point(rows):
        intervals_by_point = defaultdict(list)
        skipped_count = 0
        for row in rows:
            if row["point_id"] == MISSING_POINT_ID or row["valid_from"] is None:
                skipped_count += 1
            else:
                intervals_by_point[row["point_id"]].append(
                    (row["valid_from"], row["valid_to"])
                )
        return intervals_by_point, skipped_count

    before, skipped_before = group_intervals_by_point(
        run_sql(common_sql.POINTS, hostile_dir).to_pylist()
    )
    after, skipped_after = group_intervals_by_point(repaired[0].collect())
    assert (after.keys(), skipped_after) == (before.keys(), skipped_before)
    for point_id, intervals in after.items():
        start_dates, end_dates = zip(*sorted(intervals))
        original_bounds, repaired_bounds = (
            {day for row in rows for day in row if day}
            for rows in (before[point_id], intervals)
        )
        assert (min(repaired_bounds), max(repaired_bounds)) == (
            min(original_bounds),
            max(original_bounds),
        )
        assert all(start <= end for start, end in intervals if end)
        assert end_dates[-1] is not None or (start_dates[-1], None) in before[point_id]
        assert [end + timedelta(days=1) for end in end_dates[:-1]] == list(
            start_dates[1:]
        )


def test_repair_impact_matches_allocation_before_and_after_repair(
    spark, repaired, hostile_dir
):
    impact = registry_repair_impact(spark, hostile_dir)
    registry_queries = {
        "before": common_sql.POINTS,
        "after": common_sql.classify_points(f"FROM '{repaired[1]}/*.parquet'"),
    }
    for stage, points_sql in registry_queries.items():
        expected = run_sql(
            f"""SELECT company, month, count(*) AS row_count_{stage}, count(*) - count(smc) AS anomaly_rows_{stage},
                       sum(smc) AS smc_{stage}
                FROM ({common_sql.point_days(points_sql)}) GROUP BY ALL""",
            hostile_dir,
        )
        assert_same_rows(impact.select(expected.column_names), expected)
