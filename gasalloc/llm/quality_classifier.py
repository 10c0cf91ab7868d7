"""Score documents with supervised subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Each word contributes three learned vectors from one hashed embedding table: its unigram, its bigram
with the previous word, and the mean of its character n-grams. A document embedding is the average over
its words, and a softmax layer converts it to class probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from gasalloc.llm.documents import clean_text
from gasalloc.llm.examples import LabelledSample, draw_balanced_sample
from gasalloc.llm.model_files import load_arrays, save_arrays
from gasalloc.llm.tasks import add_computed_columns, slice_bounds
from gasalloc.llm.words import (
    TokenizedTexts,
    as_list,
    hash_to_bucket,
    to_code_points,
    extend_hash,
    hash_strings,
    lengths_to_offsets,
    ranges,
    sum_runs,
)

_MODEL_KIND = "quality classifier"
_BUCKET_BITS = 19
_MAX_NGRAM_LENGTH = 3
_SLICE_BYTES = 2 * 1024 * 1024
_TRAINING_SLICE_BYTES = 256 * 1024
_NEXT_WORD_PATTERN = re.compile(rb"\s(\S+)")
# Two reserved rows follow the hash buckets. All repeated-word bigrams share the first, so repetition is detected
# even for words unseen in training. The second stays zero and pads n-grams that extend past the end of their word.
_SAME_PAIR_INDEX = 2**_BUCKET_BITS
_PADDING_INDEX = _SAME_PAIR_INDEX + 1


class _Features:
    """Embedding indices for a batch of texts: unigrams per dictionary entry, bigrams per word, n-grams per character."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = TokenizedTexts.of(texts)
        hashes = hash_strings(words.dictionary)
        self.of_entry = hash_to_bucket(hashes, _BUCKET_BITS)

        current = hashes[words.codes]
        previous = np.roll(current, 1)
        previous[words.bounds[:-1][words.counts > 0]] = 0
        self.of_pair = hash_to_bucket(extend_hash(previous, current), _BUCKET_BITS)
        self.of_pair[previous == current] = _SAME_PAIR_INDEX

        self.lengths = pc.utf8_length(words.dictionary).to_numpy() + 2
        self.offsets = lengths_to_offsets(self.lengths)
        n_chars = self.offsets[-1]
        code_points = to_code_points(
            f" {'  '.join(as_list(words.dictionary))}{' ' * _MAX_NGRAM_LENGTH}"
        )
        ngram_hashes = np.zeros(n_chars, np.uint64)
        self.of_ngram = []
        for offset in range(_MAX_NGRAM_LENGTH):
            ngram_hashes = extend_hash(
                ngram_hashes, code_points[offset : offset + n_chars]
            )
            self.of_ngram.append(hash_to_bucket(ngram_hashes, _BUCKET_BITS))
            for offset_from_end in range(offset):
                self.of_ngram[-1][
                    self.offsets[1:] - 1 - offset_from_end
                ] = _PADDING_INDEX
        self.n_ngrams = sum(
            np.maximum(self.lengths - offset, 0) for offset in range(_MAX_NGRAM_LENGTH)
        )

    def averages(self, weights: np.ndarray) -> np.ndarray:
        """Average each text's feature weights over its words, given one scalar weight per embedding row."""
        ngram_means = (
            sum_runs(sum(weights[indices] for indices in self.of_ngram), self.offsets)
            / self.n_ngrams
        )
        sums = self.words.total(ngram_means + weights[self.of_entry]) + sum_runs(
            weights[self.of_pair], self.words.bounds
        )
        return sums / np.maximum(self.words.counts, 1)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct embedding indices and their weights, the sparse form of :meth:`averages`."""
        for start, end in pairwise(self.words.bounds):
            entries, counts = np.unique(self.words.codes[start:end], return_counts=True)
            char_positions = ranges(self.offsets[entries], self.lengths[entries])
            ngram_weights = np.repeat(
                counts / self.n_ngrams[entries], self.lengths[entries]
            )
            feature_indices = [
                self.of_entry[entries],
                self.of_pair[start:end],
                *(indices[char_positions] for indices in self.of_ngram),
            ]
            indices, inverse = np.unique(
                np.concatenate(feature_indices).astype(np.int32), return_inverse=True
            )
            weights = np.bincount(
                inverse,
                np.concatenate(
                    [counts, np.ones(end - start), *[ngram_weights] * _MAX_NGRAM_LENGTH]
                ),
            )
            yield indices[indices != _PADDING_INDEX], (
                weights[indices != _PADDING_INDEX] / max(end - start, 1)
            ).astype(np.float32)


def _average_features(
    texts: pa.Array, weights: np.ndarray, chunk_bytes: int = _SLICE_BYTES
) -> np.ndarray:
    """Average each text's feature weights, processing texts over ``chunk_bytes`` in chunks to limit memory use."""
    is_long = pc.greater(pc.binary_length(texts), chunk_bytes)
    averages = _Features(
        pc.if_else(is_long, "", texts) if is_long.true_count else texts
    ).averages(weights)
    for row in pc.indices_nonzero(is_long).to_pylist():
        averages[row] = _average_in_chunks(
            memoryview(texts[row].as_buffer()), weights, chunk_bytes
        )
    return averages


def _average_in_chunks(
    text: memoryview, weights: np.ndarray, chunk_bytes: int
) -> float:
    """Average over chunks that overlap by one word to preserve bigrams, subtracting the double-counted word."""
    total = n_words = start = 0
    while start < len(text):
        next_word = _NEXT_WORD_PATTERN.search(text, start + chunk_bytes)
        overlap_start, end = next_word.span(1) if next_word else (len(text), len(text))
        features = _Features(
            pa.array(
                [bytes(text[start:end]), bytes(text[overlap_start:end])], pa.string()
            )
        )
        signed_counts = features.words.counts * (1, -1)
        total = total + features.averages(weights) @ signed_counts
        n_words = n_words + signed_counts.sum()
        start = overlap_start
    return total / max(n_words, 1)


@dataclass(frozen=True)
class QualityClassifier:
    """Binary text classifier: an embedding table plus the softmax weights and bias for classes 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        label_column: str = "label",
        text_column: str = "text",
        sample_size: int = 4000,
        dimensions: int = 8,
        steps: int = 16_000,
        learning_rate: float = 0.3,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on at most ``sample_size`` rows labelled 0 or 1; see :func:`draw_balanced_sample`.

        The sample is class-balanced, and the bias is then corrected to the class priors of all examples. With
        no examples, every text scores 0.5; with only one class, every text is assigned to that class.
        """
        label = col(label_column).try_cast("int")
        valid_examples = examples.select(
            label.alias("label"), col(text_column).alias("text")
        ).where("label IN (0, 1)")
        return cls._fit(
            draw_balanced_sample(valid_examples, "label", "text", sample_size),
            dimensions,
            steps,
            learning_rate,
            seed,
        )

    @classmethod
    def _fit(
        cls,
        sample: LabelledSample,
        dimensions: int,
        steps: int,
        learning_rate: float,
        seed: int,
    ) -> QualityClassifier:
        """Minimize cross-entropy with stochastic gradient descent, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((_PADDING_INDEX + 1, dimensions), np.float32)
        output_weights = rng.standard_normal((dimensions, 2), np.float32)
        bias = np.zeros(2, np.float32)
        labels = np.array(sample.classes, np.int64)[sample.targets]
        batch_slices = slice_bounds(sample.texts, _TRAINING_SLICE_BYTES)
        bags = [
            bag
            for batch_slice in batch_slices
            for bag in _Features(sample.texts[batch_slice]).bags()
        ]

        for step, example_index in enumerate(
            rng.permutation(steps) % len(bags) if bags else []
        ):
            indices, weights = bags[example_index]
            vectors = embeddings.take(indices, axis=0)
            hidden = weights @ vectors
            error = _softmax(hidden @ output_weights + bias)
            error[labels[example_index]] -= 1
            if abs(error[0]) > 1e-3:
                error *= learning_rate * (1 - step / steps)
                embeddings[indices] = vectors - np.outer(
                    weights, output_weights @ error
                )
                output_weights -= np.outer(hidden, error)
                bias -= error

        population_counts = np.bincount(
            np.array(sample.classes, np.int64), sample.population, minlength=2
        )
        return cls(
            embeddings,
            output_weights,
            bias
            + np.log((population_counts + 1) / (np.bincount(labels, minlength=2) + 1)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new file."""
        save_arrays(
            spark,
            path,
            _MODEL_KIND,
            embeddings=self.embeddings,
            output=self.output,
            bias=self.bias,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        return cls(**load_arrays(spark, path, _MODEL_KIND))

    def score(
        self, docs: DataFrame, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add ``score``, the probability of class 1, and ``predicted``, which is 1 when ``score >= threshold``.

        Long texts are never truncated. Null or empty texts are scored from the bias alone.
        Rows are scored independently, so identical texts get the same score and empty input produces empty output.
        """
        # Averaging commutes with the output layer, so only one scalar per embedding row needs to be broadcast.
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        )
        bias = self.bias[1] - self.bias[0]

        def score_texts(texts: pa.Array) -> dict:
            return {
                "score": np.exp(
                    -np.logaddexp(
                        0, -bias - _average_features(texts, broadcast_weights.value)
                    )
                )
            }

        scored = add_computed_columns(
            docs, clean_text(text_column), score_texts, "score double", _SLICE_BYTES
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_good(
        self, docs: DataFrame, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the documents that :meth:`score` predicts as class 1, with their original columns."""
        nested_docs = docs.select(struct("*").alias("document"))
        return (
            self.score(nested_docs, f"document.{text_column}", threshold)
            .where("predicted = 1")
            .select("document.*")
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
