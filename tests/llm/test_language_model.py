import io
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from gasalloc.llm.language_model import LanguageModel, LanguageModelConfig
from gasalloc.llm.ngram_blocks import sum_counts_by_key
from gasalloc.llm.trie import EliasFano, Trie, write_trie
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.tables import collect_sorted_tuples

END = " end"


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**44))
    | st.lists(st.integers(0, 70), min_size=60)
)
def test_elias_fano_lookups_match_uncompressed_array(numbers):
    values = np.array(sorted(numbers), np.int64)
    sequence = EliasFano.view(
        section.view(np.uint8) for section in EliasFano.encode(values)
    )
    assert sequence.access(np.arange(len(values))).tolist() == values.tolist()
    targets = np.concatenate((values, values + 1, np.arange(200), [2**50]))
    positions, is_match = sequence.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def unpack_trigrams(packed):
    return np.column_stack([packed >> shift & 0xFFFF for shift in (32, 16, 0)]).astype(
        np.uint64
    )


def test_trie_is_compact_and_finds_only_stored_ngrams():
    rng = np.random.default_rng(1)
    ids = rng.zipf(1.2, (3, 300_000)) % 2**16
    query_keys = ids[0] << 32 | ids[1] << 16 | ids[2]
    keys = np.unique(query_keys[:200_000])
    contexts = np.unique(keys >> 16)
    probabilities = 10 ** -rng.uniform(0, 5, len(keys))
    backoffs = rng.uniform(0.1, 1, len(contexts))
    buffer = io.BytesIO()
    write_trie(buffer, unpack_trigrams(keys), probabilities, backoffs)

    actual_probabilities, actual_backoffs = Trie(buffer.getvalue()).look_up(
        unpack_trigrams(query_keys)
    )
    probability_by_key = dict(zip(keys, probabilities))
    backoff_by_context = dict(zip(contexts, backoffs))
    np.testing.assert_allclose(
        actual_probabilities,
        [probability_by_key.get(key, 0) for key in query_keys],
        rtol=0.05,
    )
    np.testing.assert_allclose(
        actual_backoffs,
        [backoff_by_context.get(key >> 16, 1) for key in query_keys],
        rtol=0.05,
    )
    assert len(buffer.getvalue()) < 6 * len(keys)


def test_ngrams_wider_than_64_bits_are_counted_without_collisions():
    rng = np.random.default_rng(2)
    codes = np.array([0, 2, 2**23, 2**24 - 1, 2**24, 2**63, 2**64 - 1], np.uint64)
    ngrams = rng.choice(codes, (20_000, 5))
    np.testing.assert_equal(
        sum_counts_by_key(ngrams), np.unique(ngrams, axis=0, return_counts=True)
    )


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated Kneser-Ney smoothing."""

    def __init__(self, texts, config):
        self.order = config.order
        self.discount = config.discount
        self.counts = Counter(
            token for text in texts for token in [*split_lowercase_words(text), END]
        )
        self.mass = self.counts.total() + len(self.counts) + 1
        self.followers = defaultdict(Counter)
        ngrams = [ngram for text in texts for ngram in self.ngrams(text)]
        for _ in range(1, self.order):
            for *context, word in ngrams:
                self.followers[tuple(context)][word] += 1
            ngrams = [ngram[1:] for ngram in set(ngrams)]

    def ngrams(self, text):
        tokens = [*[END] * (self.order - 1), *split_lowercase_words(text), END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram[0]] + 1) / self.mass
        lower_order = self.probability(ngram[1:])
        counts = self.followers[ngram[:-1]]
        discounted = max(counts[ngram[-1]] - self.discount, 0)
        return (
            (discounted + self.discount * len(counts) * lower_order) / counts.total()
            if counts
            else lower_order
        )

    def score(self, text):
        tokens = [*split_lowercase_words(text), END]
        return (
            len(tokens),
            sum(token in self.counts for token in tokens),
            self.counts.total(),
            sum(math.log10((self.counts[token] + 1) / self.mass) for token in tokens),
            sum(map(math.log10, map(self.probability, self.ngrams(text)))),
        )


def corpus():
    rng = random.Random(3)
    texts = [
        " THE ".join(
            generate_text(rng, 2, ["a", "b", "c"]) for _ in range(rng.randint(1, 30))
        )
        for _ in range(60)
    ]
    return [*make_edge_case_rows(), *enumerate(texts)]


@pytest.mark.parametrize(
    ("is_huge", "shape"),
    [
        (False, LanguageModelConfig()),
        (True, LanguageModelConfig(word_bits=4, shard_tokens=150)),
        (False, LanguageModelConfig(order=2, discount=0.5, shard_tokens=500)),
        (False, LanguageModelConfig(order=4, word_bits=15, shard_tokens=300)),
    ],
)
def test_scores_match_reference_model_within_quantisation_error(
    spark, huge, tmp_path, is_huge, shape
):
    session = huge if is_huge else spark
    train_rows = corpus()[3:-20]
    LanguageModel.train(documents(session, train_rows), str(tmp_path), shape)
    actual = collect_sorted_tuples(
        LanguageModel.load(session, str(tmp_path)).score(documents(session, corpus()))
    )
    reference = ReferenceKneserNeyModel([text for _, text in train_rows], shape)
    expected = sort_rows((doc_id, *reference.score(text)) for doc_id, text in corpus())
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for (_, n_tokens, _, _, base_score, score, _), (
        *_,
        expected_base_score,
        expected_score,
    ) in zip(actual, expected):
        assert base_score == pytest.approx(expected_base_score, abs=1e-7)
        assert score == pytest.approx(expected_score, abs=0.005 * n_tokens)


def test_words_without_short_ids_have_distinct_ngrams(spark, tmp_path):
    train_texts = [
        *["the red fox", "a blue owl"] * 5,
        *["the a"] * 10,
        "one lone word",
        "some other thing",
    ]
    config = LanguageModelConfig(word_bits=2)
    model = LanguageModel.train(
        documents(spark, list(enumerate(train_texts))), str(tmp_path), config
    )
    texts = ["the red fox", "the blue fox", "one lone word", "one other word"]
    scores = [
        score
        for _, score in collect_sorted_tuples(
            model.score(documents(spark, list(enumerate(texts)))), "doc_id", "score"
        )
    ]
    assert scores[0] > scores[1] + 1 and scores[2] > scores[3] + 1
    reference = ReferenceKneserNeyModel(train_texts, config)
    assert scores == pytest.approx(
        [reference.score(text)[-1] for text in texts], abs=0.02
    )


def test_shards_stay_balanced_with_skewed_word_frequencies(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        " the ".join(generate_text(rng, 2) for _ in range(100)) for _ in range(100)
    ]
    LanguageModel.train(
        documents(spark, list(enumerate(texts))),
        str(tmp_path),
        LanguageModelConfig(shard_tokens=2000),
    )
    sizes = [path.stat().st_size for path in (tmp_path / "order-3").glob("*.trie")]
    assert len(sizes) >= 15 and max(sizes) < 1.5 * sum(sizes) / len(sizes)


def test_salted_aggregation_of_hot_context_preserves_scores(spark, huge, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, " of the ".join(generate_text(rng, 1) for _ in range(12)))
        for doc_id in range(150)
    ]
    unsalted, salted = (
        dict(
            collect_sorted_tuples(
                LanguageModel.train(docs, str(tmp_path / name), config).score(docs),
                "doc_id",
                "score / n_tokens",
            )
        )
        for name, docs, config in [
            ("whole", documents(spark, rows), LanguageModelConfig()),
            ("salted", documents(huge, rows), LanguageModelConfig(shard_tokens=100)),
        ]
    )
    assert salted == pytest.approx(unsalted, abs=0.005)


def test_missing_shard_raises(spark, tmp_path):
    docs = documents(spark, [(1, "a b")])
    model = LanguageModel.train(docs, str(tmp_path))
    next((tmp_path / "order-2").glob("*.trie")).unlink()
    with pytest.raises(PythonException, match="shard-00000000"):
        model.score(docs)


def test_training_and_scoring_handle_empty_input(spark, tmp_path):
    model = LanguageModel.train(documents(spark, []), str(tmp_path))
    assert collect_sorted_tuples(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()
