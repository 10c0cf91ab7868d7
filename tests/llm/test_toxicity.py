"""Tests for the toxicity model, using nonsense words in place of real insults."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gasalloc.llm.toxicity import (
    _CALIBRATION_FOLDS,
    ToxicityModel,
    _compute_sketches,
    find_maximal_segments,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.tables import collect_sorted_tuples

INSULTS = ["grubwort", "snarf", "blörgish", "blörged", "blörgs"]


def find_reference_segments(scores, offset=0):
    """Find the shortest maximum-sum segment by brute force, then recurse on either side of it."""
    spans = [
        (first, last)
        for first in range(len(scores))
        for last in range(first, len(scores))
    ]
    best_score, _, first, last = max(
        ((sum(scores[a : b + 1]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if best_score <= 0:
        return []
    right_segments = find_reference_segments(scores[last + 1 :], offset + last + 1)
    return [
        *find_reference_segments(scores[:first], offset),
        (offset + first, offset + last, best_score),
        *right_segments,
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_reference_segments(
        scores
    )


def generate_toxicity_samples(rng, count):
    for doc_id in range(count):
        words = generate_text(rng, rng.randint(20, 200)).split()
        is_toxic = doc_id % 5 == 0
        for insult in rng.choices(INSULTS, k=3 * is_toxic):
            words.insert(rng.randrange(len(words)), insult)
        yield doc_id, " ".join(words), int(is_toxic)


def examples():
    rng = random.Random(1)
    base_text = f"{generate_text(rng, 300)} innocent snarf grubwort"
    near_duplicates = [(0, f"{base_text} {i}", 1) for i in range(30)]
    return [
        *generate_toxicity_samples(rng, 500),
        *near_duplicates,
        *((*row, label) for row in make_edge_case_rows() for label in (0, None)),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return ToxicityModel.train(documents(spark, examples(), "label int"))


def test_accuracy_on_held_out_documents(spark, model):
    scored_df = model.score(
        documents(
            spark, list(generate_toxicity_samples(random.Random(2), 300)), "label int"
        )
    )
    assert collect_sorted_tuples(scored_df, "avg(int(predicted = label))")[0][0] >= 0.99


def test_locates_all_toxic_passages_in_long_text(spark, model):
    filler = f" \U0001d11e é {generate_text(random.Random(3), 50_000)}. "
    first = "SNARF, you «grubwort» blörgs"
    second = "blörgingly ka snarf-snarf"
    row = model.score(
        documents(spark, [(1, f"{filler}{first}!{filler}{second}")])
    ).first()
    assert row.predicted == 1 and [
        row.text[passage.start : passage.end] for passage in row.passages
    ] == [first, second]


def test_same_insult_scores_lower_in_longer_text(spark, model):
    texts = [
        f"snarf {generate_text(random.Random(4), length)}"
        for length in (3, 300, 30_000)
    ]
    scored_df = model.score(documents(spark, list(enumerate(texts))))
    short_score, medium_score, long_score = (
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    )
    assert short_score > 0.7 and short_score > medium_score > long_score


def test_benign_words_in_near_duplicates_do_not_become_markers(model):
    assert "snarf " in model.markers and not any(
        marker.startswith("inno") for marker in model.markers
    )


def select_calibration_texts(spark, texts):
    """Return the texts that, if labelled clean, are held out of marker selection for calibration."""
    rows = list(zip(texts, map(int, _compute_sketches(pa.array(texts))["sketch"])))
    sketches_df = spark.createDataFrame(rows, "text string, sketch long")
    return [
        text
        for (text,) in collect_sorted_tuples(
            sketches_df.where(f"pmod(xxhash64(sketch), {_CALIBRATION_FOLDS}) = 0"),
            "text",
        )
    ]


def test_clean_duplicates_count_once_in_calibration_and_cause_no_false_negatives(spark):
    rng = random.Random(5)
    calibration_text = select_calibration_texts(
        spark, [f"{generate_text(rng, 40)}{' snarf' * 12}" for _ in range(40)]
    )[0]
    baseline_model, duplicates_model = (
        ToxicityModel.train(
            documents(
                spark,
                [*examples(), *[(0, calibration_text, 0)] * num_copies],
                "label int",
            )
        )
        for num_copies in (1, 1500)
    )
    toxic_rows = [
        (doc_id, f"{generate_text(rng, 50)} snarf grubwort {generate_text(rng, 50)}")
        for doc_id in range(50)
    ]
    assert (
        collect_sorted_tuples(
            duplicates_model.score(documents(spark, toxic_rows)),
            "predicted",
            "size(passages)",
        )
        == [(1, 1)] * 50
    )
    assert (duplicates_model.log_rate, duplicates_model.decay) == (
        baseline_model.log_rate,
        baseline_model.decay,
    )


def test_fitted_distribution_accounts_for_all_clean_segments(spark):
    rows = [
        (sketch, "snarf ka lo" if sketch % 5 else "snarf snarf lo", 3)
        for sketch in range(1000)
    ]
    clean_df = spark.createDataFrame(rows, "sketch long, text string, n_words long")
    fitted = ToxicityModel({"snarf ": 3.0}, -1.0, 0.2)._calibrated(clean_df)
    assert 3000 * math.exp(fitted.log_rate - fitted.decay * 3.0) == pytest.approx(
        1000, rel=0.01
    )
    assert fitted.decay == pytest.approx((1000 + 30) / (200 * 3.0 + 30))


def test_marker_broadcast_limit_does_not_affect_scores(spark, session, model, tmp_path):
    path = str(tmp_path / "model.npz")
    ToxicityModel.train(
        documents(session, examples(), "label int"), max_markers=2
    ).save(session, path)
    limited_model = ToxicityModel.load(session, path)
    rows = [
        *(row[:2] for row in generate_toxicity_samples(random.Random(6), 40)),
        *enumerate(INSULTS * 20),
        *make_edge_case_rows(),
    ]
    scored_df = limited_model.score(documents(session, rows))
    expected_df = model.score(documents(spark, rows))
    assert len(limited_model.markers) == 2 and scored_df.columns == expected_df.columns
    assert sorted(scored_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_training_does_not_depend_on_partitions_or_join_plans(huge, model):
    assert (
        ToxicityModel.train(
            documents(huge, examples()[::-1], "label int").repartition(3)
        )
        == model
    )


def test_edge_case_rows_score_zero(spark, model):
    scored_rows = collect_sorted_tuples(
        model.score(documents(spark, make_edge_case_rows())),
        "score",
        "predicted",
        "size(passages)",
        "key",
    )
    assert scored_rows == [(0.0, 0, 0, "mine")] * len(make_edge_case_rows())
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, "snarf", 1)], [(1, None, 1), (2, None, 0)]])
def test_scores_zero_without_training_examples_of_both_classes(spark, rows):
    untrained = ToxicityModel.train(documents(spark, rows, "label int"))
    assert collect_sorted_tuples(
        untrained.score(documents(spark, [(1, "snarf")])), "score"
    ) == [(0.0,)]
