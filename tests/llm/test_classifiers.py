"""Tests for sampling, quality classification and language identification, using synthetic languages and spam."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gasalloc.llm.examples import attach_labels, draw_balanced_sample
from gasalloc.llm.language_id import LanguageIdentifier, _vectorise_text
from gasalloc.llm.quality_classifier import (
    QualityClassifier,
    _average_features,
    _Features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.tables import collect_sorted_tuples

# Three related languages that differ by one syllable, two more in Cyrillic, and one with no known family.
LANGUAGES = {
    "da": [*SYLLABLES, "øj"],
    "nb": [*SYLLABLES, "øy"],
    "sv-SE": [*SYLLABLES, "öj"],
    "ru": ["на", "ро", "ст", "ви", "ко", "ы"],
    "uk": ["на", "ро", "ст", "ви", "ко", "ї"],
    "zz": ["qu", "xi", "zho", "wa"],
}
WEIGHT_TABLE = np.append(np.random.default_rng(1).normal(size=2**19 + 1), 0)
SHORT_TEXT_STRATEGY = st.text("aabÉΣж\U0001d11e1.   \n\x0b\x1c\xa0", max_size=40)


def test_sample_is_bounded_balanced_and_independent_of_ids_and_partitioning(spark):
    rows = [
        (doc_id, f"text {doc_id}", "rare" if doc_id < 10 else "abbb"[doc_id % 4])
        for doc_id in range(3000)
    ]
    sample = draw_balanced_sample(
        documents(spark, [*rows, (1, "unlabelled", None)], "lang string"),
        "lang",
        "text",
        200,
    )
    counts = Counter(sample.classes[target] for target in sample.targets)
    assert (
        counts["rare"] == 10
        and 70 < counts["a"] < 120
        and 70 < counts["b"] < 120
        and counts.total() <= 200
    )
    shuffled_df = documents(
        spark, [(None, *row[1:]) for row in rows[::-1]], "lang string"
    ).repartition(3)
    assert draw_balanced_sample(shuffled_df, "lang", "text", 200).texts == sample.texts
    assert (
        0
        < sum(
            map(
                len,
                draw_balanced_sample(
                    shuffled_df, "lang", "text", 200, max_bytes=400
                ).texts.to_pylist(),
            )
        )
        <= 400
    )


def test_null_and_conflicting_labels_are_ignored(session):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (4, None),
        (None, 1),
        (9, 1),
    ]
    docs = documents(session, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, None)])
    labelled_df = attach_labels(
        docs, session.createDataFrame(labels, "doc_id long, good int"), "good"
    )
    assert collect_sorted_tuples(labelled_df, "doc_id", "label") == [(1, 1), (4, 0)]


def generate_quality_samples(rng, count, syllables=SYLLABLES):
    corruptions = [
        lambda words: [f"{word}$$$" for word in words],
        lambda words: [word.upper() for word in words],
        lambda words: [word for word in words[:6] for _ in range(10)],
    ]
    for doc_id in range(count):
        words, is_good = (
            generate_text(rng, rng.randint(20, 100), syllables).split(),
            doc_id % 4 > 0,
        )
        yield doc_id, " ".join(
            words if is_good else rng.choice(corruptions)(words)
        ), int(is_good)


@pytest.fixture(scope="module")
def classifier(spark):
    edge_cases = [(*row, label) for row in make_edge_case_rows() for label in (None, 7)]
    return QualityClassifier.train(
        documents(
            spark,
            [
                *generate_quality_samples(random.Random(1), 400),
                (0, None, 0),
                *edge_cases,
            ],
            "label int",
        )
    )


def test_classifier_generalises_to_held_out_texts_and_unseen_words(spark, classifier):
    rows = [
        *generate_quality_samples(random.Random(2), 200),
        *generate_quality_samples(random.Random(3), 100, [*SYLLABLES, "zug", "wy"]),
    ]
    scored_df = classifier.score(documents(spark, rows, "label int"))
    assert collect_sorted_tuples(scored_df, "avg(int(predicted = label))")[0][0] >= 0.98


def test_spam_is_detected_at_either_end_of_long_text(spark, classifier):
    clean = generate_text(random.Random(5), 20_000)
    spam = " ".join(["spam$$$"] * 200_000)
    docs = documents(
        spark, [(1, clean), (2, f"{clean} {spam}"), (3, f"{spam} {clean}")]
    )
    filtered_df = classifier.keep_good(docs)
    assert filtered_df.columns == docs.columns and collect_sorted_tuples(
        filtered_df, "doc_id", "score"
    ) == [(1, "mine")]


def test_feature_averages_match_between_training_and_scoring():
    features = _Features(
        pa.array([text or "" for text in [*EDGE_CASE_TEXTS, "a a b a"]])
    )
    bag_averages = [
        weights @ WEIGHT_TABLE[indices] for indices, weights in features.bags()
    ]
    np.testing.assert_allclose(features.averages(WEIGHT_TABLE), bag_averages, atol=1e-5)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(SHORT_TEXT_STRATEGY, min_size=1, max_size=3), st.integers(1, 12))
def test_chunking_preserves_feature_averages_and_ngrams(texts, limit):
    column = pa.array(texts)
    np.testing.assert_allclose(
        _average_features(column, WEIGHT_TABLE, limit),
        _Features(column).averages(WEIGHT_TABLE),
        atol=1e-9,
    )
    np.testing.assert_equal(
        [_vectorise_text(text, limit) for text in texts],
        list(map(_vectorise_text, texts)),
    )


def test_feature_extraction_peak_memory_is_under_three_times_text_size():
    text = f"{generate_text(random.Random(6), 10_000)} " * 100
    column = pa.array([text])
    tracemalloc.start()
    try:
        _vectorise_text(text, 2**16)
        _average_features(column, WEIGHT_TABLE, 2**16)
        assert tracemalloc.get_traced_memory()[1] < 3 * len(text)
    finally:
        tracemalloc.stop()


def test_edge_case_scores_are_independent_of_row_order_and_batching(
    spark, huge, classifier
):
    scores = collect_sorted_tuples(
        classifier.score(documents(spark, make_edge_case_rows())),
        "text",
        "score",
        "predicted",
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scores
    )
    assert len(scores) == len(make_edge_case_rows()) and scores[0][1] == scores[1][1]
    assert (
        collect_sorted_tuples(
            classifier.score(documents(huge, make_edge_case_rows()[::-1])),
            "text",
            "score",
            "predicted",
        )
        == scores
    )


def test_classifier_handles_empty_and_single_class_training_data(spark):
    untrained = QualityClassifier.train(documents(spark, [], "label int"))
    assert collect_sorted_tuples(
        untrained.score(documents(spark, [(1, "anything")])), "score"
    ) == [(0.5,)]
    assert untrained.score(documents(spark, [])).collect() == []
    positive_only = QualityClassifier.train(
        documents(spark, [(1, "all is well", 1)], "label int"), steps=100
    )
    assert collect_sorted_tuples(
        positive_only.score(documents(spark, [(1, "$$$"), (2, None)])), "predicted"
    ) == [(1,), (1,)]


def generate_language_samples(rng, count):
    return [
        (0, generate_text(rng, rng.randint(60, 120), LANGUAGES[code]), code)
        for code in LANGUAGES
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    edge_cases = [(1, None, "da"), (2, "123", "letterless"), (3, "no label", None)]
    return LanguageIdentifier.train(
        documents(
            spark,
            generate_language_samples(random.Random(1), 40) + edge_cases,
            "lang string",
        )
    )


def test_identifier_distinguishes_languages_within_a_family(spark, identifier):
    pair_counts = {family.name: family.duels.shape[1] for family in identifier.families}
    assert pair_counts == {"Germanic": 3, "Slavic": 1, "zz": 0}
    predictions_df = identifier.predict(
        documents(spark, generate_language_samples(random.Random(2), 30), "lang string")
    )
    assert (
        collect_sorted_tuples(predictions_df, "avg(int(lang_pred = lang))")[0][0]
        >= 0.98
    )
    assert collect_sorted_tuples(
        predictions_df.where("lang = 'uk'").select("family").distinct()
    ) == [("Slavic",)]


def test_identifier_uses_full_text(identifier):
    rng = random.Random(3)
    assert (
        identifier.identify(
            f"{generate_text(rng, 3000, LANGUAGES['da'])} {generate_text(rng, 60_000, LANGUAGES['uk'])}"
        )[0]
        == "uk"
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = identifier.predict(
        documents(spark, [*make_edge_case_rows(), (1, "a"), (2, "́")])
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) + 2
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (LANGUAGES if has_letter else ["und"])
            and 0 <= row.score <= has_letter
        )


def test_identifier_handles_empty_training_data_and_empty_input(spark, identifier):
    untrained = LanguageIdentifier.train(documents(spark, [], "lang string"))
    assert collect_sorted_tuples(
        untrained.predict(documents(spark, [(1, "word")])), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert identifier.predict(documents(spark, [])).collect() == []
