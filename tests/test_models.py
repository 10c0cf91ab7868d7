"""Validate models against holdout data or a brute-force reference fit."""

from datetime import date

import numpy as np
import pytest

from gasalloc.models.shapes import assign_clusters
from gasalloc.plans import common_sql as sql
from gasalloc.plans import learning
from tests.compare import assert_same_rows, run_sql
from tests.hostile import generate_adversarial_tables
from tests.tables import point, collect_sorted_tuples

ATTRIBUTES = "point_id, station, vat_id, treatment, profile, annual_volume"
HOLDOUT_PREDICATE = "point_id LIKE '%0'"
USABLE_VOLUME_PREDICATE = "annual_volume > 0 AND isfinite(annual_volume)"
KNOWN_PROFILE_PREDICATE = (
    f"coalesce(profile IN (SELECT profile FROM ({sql.PROFILES})), false)"
)
FINAL_VALUES = (
    f"SELECT zone, gas_day, wkr FROM ({sql.SERIES_VALUES}) WHERE {sql.FINAL_SERIES}"
)


@pytest.fixture(params=["sf0.01", "hostile"])
def case(request, shared_tables, hostile_dir):
    """Return a data directory and whether it has a learnable signal (the adversarial data is pure noise)."""
    return (
        (hostile_dir, False)
        if request.param == "hostile"
        else (shared_tables(request.param), True)
    )


def build_scored_rows_query(labelled_predicate, missing_predicate):
    return f"""SELECT {ATTRIBUTES}, CASE WHEN {missing_predicate} THEN 'missing' ELSE 'holdout' END AS role
               FROM ({sql.POINTS}) WHERE {missing_predicate} OR ({labelled_predicate} AND {HOLDOUT_PREDICATE})"""


def compute_training_statistic(agg_expr, labelled_predicate, data_dir):
    return run_sql(
        f"SELECT {agg_expr} FROM ({sql.POINTS}) WHERE {labelled_predicate} AND NOT {HOLDOUT_PREDICATE}",
        data_dir,
    )[0][0].as_py()


def test_volume_imputation_beats_median_baseline_on_holdout(spark, case):
    data_dir, has_signal = case
    result = learning.impute_annual_volume(spark, data_dir)
    assert_same_rows(
        result.drop("predicted_volume"),
        run_sql(
            build_scored_rows_query(USABLE_VOLUME_PREDICATE, "annual_volume IS NULL"),
            data_dir,
        ),
    )
    rows = result.toPandas()
    assert np.isfinite(np.log(rows.predicted_volume)).all()
    assert (
        rows.groupby(["profile", "treatment"], dropna=False)
        .predicted_volume.nunique()
        .max()
        == 1
    )
    if has_signal:
        holdout = rows[rows.role == "holdout"]
        median = compute_training_statistic(
            "median(annual_volume)", USABLE_VOLUME_PREDICATE, data_dir
        )
        model_error, baseline_error = (
            np.log(prediction / holdout.annual_volume).abs().mean()
            for prediction in (holdout.predicted_volume, median)
        )
        assert model_error <= 0.6 * baseline_error


def test_profile_inference_beats_majority_class_baseline_on_holdout(spark, case):
    data_dir, has_signal = case
    result = learning.infer_missing_profile(spark, data_dir)
    assert_same_rows(
        result.drop("predicted_profile"),
        run_sql(
            build_scored_rows_query(
                KNOWN_PROFILE_PREDICATE, f"NOT {KNOWN_PROFILE_PREDICATE}"
            ),
            data_dir,
        ),
    )
    rows = result.toPandas()
    assert set(rows.predicted_profile) <= set(
        compute_training_statistic(
            "list(DISTINCT profile)", KNOWN_PROFILE_PREDICATE, data_dir
        )
    )
    if has_signal:
        holdout = rows[rows.role == "holdout"]
        majority_class = compute_training_statistic(
            "mode(profile)", KNOWN_PROFILE_PREDICATE, data_dir
        )
        assert (holdout.predicted_profile == holdout.profile).mean() >= (
            holdout.profile == majority_class
        ).mean() + 0.2


def test_training_excludes_holdout_and_tolerates_extreme_volumes(spark, make_dir):
    holdout_points = [point("10", profile="T1", volume=1e300)] * 9
    extreme_points = [
        point("2", profile=None, volume=volume)
        for volume in (float("inf"), float("-inf"), 0.0)
    ]
    profiles = [(profile, "2024-01-01", 0.1, 0.1, 2024) for profile in ("C1", "T1")]
    data_dir = make_dir(
        delivery_points=[point("1", volume=100.0), *holdout_points, *extreme_points],
        load_profiles=profiles,
    )
    assert (
        collect_sorted_tuples(
            learning.infer_missing_profile(spark, data_dir), "predicted_profile"
        )
        == [("C1",)] * 12
    )
    assert (
        collect_sorted_tuples(
            learning.impute_annual_volume(spark, data_dir), "predicted_volume"
        )
        == [(pytest.approx(100, rel=0.01),)] * 9
    )


def test_clusters_are_compact_and_report_distance_to_centroid(spark, case):
    data_dir, has_signal = case
    monthly = run_sql(
        f"""SELECT vat_id, station, month(gas_day) AS month, sum((c_wkr + c_const) * annual_volume / 100) AS smc
            FROM ({sql.POINTS}) JOIN ({sql.PROFILES}) USING (profile)
            WHERE DATE '2024-02-01' BETWEEN valid_from AND valid_to AND station IS NOT NULL AND {USABLE_VOLUME_PREDICATE}
            GROUP BY ALL""",
        data_dir,
    )
    volumes = monthly.to_pandas().pivot_table(
        "smc", ["vat_id", "station"], "month", "sum", fill_value=0
    )
    rows = (
        learning.cluster_portfolio_shapes(spark, data_dir)
        .toPandas()
        .set_index(["vat_id", "station"])
        .sort_index()
    )
    assert list(rows.index) == list(volumes.index) and set(rows.cluster_id) == {
        1,
        2,
        3,
        4,
    }
    np.testing.assert_allclose(rows.yearly_smc, volumes.sum(axis=1))

    shapes = volumes.div(volumes.sum(axis=1), axis=0)
    distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - shapes.groupby(rows.cluster_id).mean().to_numpy(),
        axis=2,
    )
    np.testing.assert_allclose(
        rows.distance, distances[np.arange(len(rows)), rows.cluster_id - 1], atol=1e-12
    )
    assert (rows.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    if has_signal:
        assert (rows.distance**2).sum() <= 0.25 * (
            (shapes - shapes.mean()) ** 2
        ).to_numpy().sum()


def test_cluster_count_does_not_exceed_distinct_shape_count(spark, make_dir):
    profiles = [
        ("C1", "2024-01-01", 1.0, 1.0, 2024),
        ("T1", "2024-07-01", 1.0, 1.0, 2024),
    ]
    points = [point(vat=str(vat), profile=("C1", "T1")[vat % 2]) for vat in range(1, 7)]
    clustered = learning.cluster_portfolio_shapes(
        spark, make_dir(delivery_points=points, load_profiles=profiles)
    )
    assert (
        collect_sorted_tuples(clustered, "cluster_id", "distance")
        == [(1, 0.0)] * 3 + [(2, 0.0)] * 3
    )


def test_estimated_factors_match_dense_least_squares_fit(spark, case):
    observed = {
        (row["zone"], row["gas_day"]): row["wkr"]
        for row in run_sql(FINAL_VALUES, case[0]).to_pylist()
    }
    zones, days = ({key[axis] for key in observed} for axis in (0, 1))
    levels = [*zones, *days]
    design_matrix = np.array(
        [[level in key for level in levels] for key in observed], dtype=float
    )
    effects = dict(
        zip(
            levels,
            np.linalg.lstsq(design_matrix, list(observed.values()), rcond=1e-10)[0],
        )
    )
    expected = {
        (z, d): effects[z] + effects[d]
        for z in zones
        for d in days
        if (z, d) not in observed
    }
    estimated = {
        row[:2]: row[2]
        for row in learning.estimate_missing_factors(spark, case[0]).collect()
    }
    assert expected and estimated == pytest.approx(expected, abs=1e-9)


def test_factors_are_estimated_only_within_connected_components(spark, make_dir):
    values = [
        ("01", 1, 1.0),
        ("02", 1, 1.5),
        ("02", 2, 2.0),
        ("03", 2, 1.0),
        ("09", 3, 1.0),
    ]
    feed = [
        (zone, f"2024010{day}", "C", "WKR_18", "1", wkr) for zone, day, wkr in values
    ]
    estimates = learning.estimate_missing_factors(spark, make_dir(weather_feed=feed))
    assert collect_sorted_tuples(
        estimates, "zone", "day(gas_day)", "round(estimated_wkr, 9)"
    ) == [
        ("01", 2, 1.5),
        ("01", 3, None),
        ("02", 3, None),
        ("03", 1, 0.5),
        ("03", 3, None),
        ("09", 1, None),
        ("09", 2, None),
    ]


def test_effects_propagate_across_long_chain_of_zones(spark, make_dir):
    def compute_factor(zone, day):
        return 1 + zone**2 / 100 - day / 50

    zone_days = [(zone, day) for zone in range(10, 25) for day in (zone, zone + 1)]
    feed = [
        (str(zone), f"202401{day}", "C", "WKR_18", "1", compute_factor(zone, day))
        for zone, day in zone_days
    ]
    estimates = learning.estimate_missing_factors(
        spark, make_dir(weather_feed=feed)
    ).collect()
    assert len(estimates) == 15 * 16 - len(zone_days)
    for zone, day, estimate in estimates:
        assert estimate == pytest.approx(compute_factor(int(zone), day.day), abs=1e-9)


def test_forecast_correction_is_identity_without_two_distinct_forecasts(
    spark, make_dir
):
    series = [("I", "WKR_11", 1.0), ("C", "WKR_18", 1.5)]
    feed = [
        ("05", day, kind, slot, "1", wkr)
        for day in ("20240101", "20240102")
        for kind, slot, wkr in series
    ]
    assert collect_sorted_tuples(
        learning.forecast_correction_model(spark, make_dir(weather_feed=feed))
    ) == [("05", 2, 0, 1, 0, None, None)]


def test_demand_forecast_beats_neutral_factor_baseline(spark, case):
    data_dir, has_signal = case
    point_days_sql = sql.point_days(
        daily=FINAL_VALUES, window=("DATE '2024-02-15'", sql.WINDOW[1])
    )
    expected_sql = f"""SELECT zone, gas_day, sum(smc) AS actual_smc, sum(smc_no_wkr) AS neutral_smc
                   FROM ({point_days_sql}) WHERE smc IS NOT NULL GROUP BY ALL"""
    result = learning.zone_demand_forecast(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("predicted_smc"), run_sql(expected_sql, data_dir)
    )
    rows = result.to_pandas()
    assert np.isfinite(rows.predicted_smc).all()
    if has_signal:
        model_error, baseline_error = (
            (prediction - rows.actual_smc).abs().sum()
            for prediction in (rows.predicted_smc, rows.neutral_smc)
        )
        assert model_error <= 0.9 * baseline_error


def test_demand_forecast_has_no_lookahead_leakage(spark, make_dir, hostile_dir):
    tables = generate_adversarial_tables()
    day = date(2024, 2, 15)
    perturbed_feed = [
        (*row[:5], row[5] + 1) if row[5] and (row[4] or "") >= "20240215" else row
        for row in tables["weather_feed"]
    ]
    original_rows, perturbed_rows = (
        collect_sorted_tuples(
            learning.zone_demand_forecast(spark, data_dir).where(
                f"gas_day = DATE '{day}'"
            )
        )
        for data_dir in (
            hostile_dir,
            make_dir(**tables | {"weather_feed": perturbed_feed}),
        )
    )
    assert [row[2] for row in perturbed_rows] != pytest.approx(
        [row[2] for row in original_rows]
    )
    assert [row[4] for row in perturbed_rows] == pytest.approx(
        [row[4] for row in original_rows]
    )


def test_infinite_factor_affects_only_its_connected_component(spark, make_dir):
    values = [
        ("01", 1, 1.0),
        ("02", 1, 1.5),
        ("02", 2, 2.0),
        ("08", 3, 1.0),
        ("09", 3, float("inf")),
        ("09", 4, 1.0),
    ]
    feed = [
        (zone, f"2024010{day}", "C", "WKR_18", "1", wkr) for zone, day, wkr in values
    ]
    estimates = learning.estimate_missing_factors(
        spark, make_dir(weather_feed=feed)
    ).dropna()
    assert collect_sorted_tuples(
        estimates, "zone", "day(gas_day)", "round(estimated_wkr, 9)"
    ) == [("01", 2, 1.5)]


def test_clustering_warns_when_not_converged(spark):
    shapes = spark.range(200).selectExpr(
        "transform(sequence(1, 12), month -> sin(id * month)) AS shape"
    )
    with pytest.warns(UserWarning, match="converged"):
        assign_clusters(shapes, 5, most_iterations=1)
