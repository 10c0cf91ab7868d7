"""Two-stage language identification: predict the family, then the language within it.

Texts are represented as vectors of hashed character n-grams. One-vs-rest linear support vector machines
(SVMs) select the family. Within it, each pair of languages has a one-vs-one SVM, which can focus on the
few n-grams that distinguish closely related languages. The language with the most votes is predicted.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gasalloc.llm.documents import clean_text
from gasalloc.llm.examples import draw_balanced_sample
from gasalloc.llm.model_files import load_arrays, save_arrays
from gasalloc.llm.tasks import add_computed_columns
from gasalloc.llm.words import (
    as_list,
    hash_to_bucket,
    to_code_points,
    extend_hash,
    find_run_bounds,
)

UNDETERMINED = "und"
MAX_SVMS = 1000

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
_LANGUAGES_BY_FAMILY = {
    "Austronesian": "id jv mg ms su tl",
    "Baltic": "lt lv",
    "Bantu": "rw sn sw xh zu",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "as bn gu hi mr ne or pa si ur",
    "Iranian": "fa ku ps tg",
    "Romance": "ca es fr gl it la oc pt ro",
    "Semitic": "am ar he mt ti",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
    "Uralic": "et fi hu",
}
FAMILY_BY_LANGUAGE = {
    code: family
    for family, codes in _LANGUAGES_BY_FAMILY.items()
    for code in codes.split()
}

_MODEL_KIND = "language identifier"
_BUCKET_BITS = 16
_MAX_NGRAM_LENGTH = 4
_CHUNK_CHARACTERS = 2**19
_EXCERPT_WORDS = (2, 8)
_MAX_EPOCHS = 20
_TOLERANCE = 0.1
_SPACE_CODE_POINT = 0x20

SparseVector = tuple[np.ndarray, np.ndarray]


@cache
def _build_letter_table() -> np.ndarray:
    """Map letters and marks to themselves and other code points to a space, up to the last plane with letters."""
    is_letter = [
        unicodedata.category(chr(code_point))[0] in "LM"
        for code_point in range(0x40000)
    ]
    return np.where(
        is_letter, np.arange(len(is_letter), dtype=np.uint32), _SPACE_CODE_POINT
    )


def _count_ngrams(text: str, stretch: int) -> Iterator[SparseVector]:
    """Yield the hash buckets and counts of the n-grams ending in each chunk of ``stretch`` characters."""
    overlap = np.zeros(0, np.uint32)
    for start in range(0, len(text), stretch):
        code_points = np.concatenate(
            (
                overlap,
                _build_letter_table().take(
                    to_code_points(text[start : start + stretch]), mode="clip"
                ),
            )
        )
        code_points = code_points[
            np.concatenate(
                (
                    [True],
                    (code_points[1:] != _SPACE_CODE_POINT)
                    | (code_points[:-1] != _SPACE_CODE_POINT),
                )
            )
        ]
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        buckets = []
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = extend_hash(hashes[:-1], code_points[offset:])
            buckets.append(
                hash_to_bucket(
                    hashes[max(len(overlap) - offset, 0) :], _BUCKET_BITS
                ).astype(np.int32)
            )
        sorted_buckets = np.sort(np.concatenate(buckets))
        bounds = find_run_bounds(sorted_buckets)
        yield sorted_buckets[bounds[:-1]], np.diff(bounds)
        overlap = code_points[1 - _MAX_NGRAM_LENGTH :]


def _add_counts(first: SparseVector, second: SparseVector) -> SparseVector:
    buckets, counts = map(np.concatenate, zip(first, second))
    unique_buckets, inverse_indices = np.unique(buckets, return_inverse=True)
    return unique_buckets, np.bincount(inverse_indices, counts)


def _vectorise_text(text: str, stretch: int = _CHUNK_CHARACTERS) -> SparseVector | None:
    """Return a sparse unit vector of square-rooted relative n-gram frequencies, or None if the text has no letters."""
    if not any(map(str.isalpha, text)):
        return None
    buckets, counts = reduce(_add_counts, _count_ngrams(f" {text.lower()} ", stretch))
    return buckets, np.sqrt(counts.astype(np.float32) / int(counts.sum()))


def _fit_svm(
    vectors: list[SparseVector],
    labels: np.ndarray,
    cost: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and return its weights. Vectors labelled 0 are ignored.

    Uses dual coordinate descent (Hsieh et al., 2008).
    """
    weights = np.zeros(2**_BUCKET_BITS, np.float32)
    duals, ridge = [0.0] * len(vectors), 0.5 / cost
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(np.flatnonzero(labels)):
            (buckets, values), label = vectors[i], int(labels[i])
            active_weights = weights.take(buckets)
            gradient = label * float(active_weights @ values) - 1 + ridge * duals[i]
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights.put(buckets, active_weights + step * label * values)
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class _LanguageFamily:
    """A family's one-vs-one SVMs. ``duels`` has a column per language pair, with the first as the positive class."""

    name: str
    languages: list[str]
    duels: np.ndarray

    def decide(self, vector: SparseVector) -> tuple[str, float]:
        """Return the language with the most votes and its minimum margin. Ties go to the largest minimum margin."""
        margins = np.full((len(self.languages),) * 2, np.inf)
        for (first, second), margin in zip(
            combinations(range(len(margins)), 2), _compute_margins(self.duels, vector)
        ):
            margins[first, second], margins[second, first] = margin, -margin
        votes = (margins > 0).sum(axis=1)
        min_margins = margins.min(axis=1)
        best_index = np.lexsort((-min_margins, -votes))[0]
        return self.languages[best_index], min_margins[best_index]


def _compute_margins(weight_matrix: np.ndarray, vector: SparseVector) -> np.ndarray:
    return vector[1] @ weight_matrix.take(vector[0], axis=0)


def _to_weight_matrix(weight_vectors: list[np.ndarray]) -> np.ndarray:
    return np.array(weight_vectors, np.float32).reshape(-1, 2**_BUCKET_BITS).T.copy()


def _margin_to_probability(margin: float) -> float:
    """Estimate the probability p, given that squared hinge loss is minimised at a margin of 2p - 1 (Zhang, 2004)."""
    return min(max((1 + float(margin)) / 2, 0.0), 1.0)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Two-stage language classifier. ``gates`` has a column of SVM weights per family. Each SVM takes 256 KB."""

    gates: np.ndarray
    families: list[_LanguageFamily]

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        label_column: str = "lang",
        text_column: str = "text",
        family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
        sample_size: int = 3000,
        cost: float = 2.0,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Fit on at most ``sample_size`` labelled rows, balanced across languages; see :func:`draw_balanced_sample`.

        Each text is augmented with two excerpts of a few words, so that short texts are recognised.
        """
        sample = draw_balanced_sample(examples, label_column, text_column, sample_size)
        rng = np.random.default_rng(seed)
        vectors, targets = [], []
        for text, target in zip(as_list(sample.texts), sample.targets):
            words = text.split()
            starts = [
                rng.integers(max(len(words) - length, 0) + 1)
                for length in _EXCERPT_WORDS
            ]
            excerpts = [
                " ".join(words[start : start + length])
                for start, length in zip(starts, _EXCERPT_WORDS)
            ]
            vectors += filter(None, map(_vectorise_text, [text, *excerpts]))
            targets += [target] * (len(vectors) - len(targets))

        targets_by_family: dict[str, list[int]] = {}
        for target in sorted(set(targets)):
            language = str(sample.classes[target])
            family = family_by_language.get(language) or family_by_language.get(
                re.split("[-_]", language.lower())[0], language
            )
            targets_by_family.setdefault(family, []).append(target)
        if (
            sum(
                1 + len(group) * (len(group) - 1) // 2
                for group in targets_by_family.values()
            )
            > MAX_SVMS
        ):
            raise ValueError(
                f"these families need more than {MAX_SVMS} machines; split the large ones"
            )

        def fit_binary_svm(positive: list[int], negative: list[int]) -> np.ndarray:
            labels = np.where(
                np.isin(targets, positive), 1, -np.isin(targets, negative).astype(int)
            )
            return _fit_svm(vectors, labels, cost, rng)

        families = [
            _LanguageFamily(
                name,
                [str(sample.classes[target]) for target in group],
                _to_weight_matrix(
                    [
                        fit_binary_svm([first], [second])
                        for first, second in combinations(group, 2)
                    ]
                ),
            )
            for name, group in targets_by_family.items()
        ]
        return cls(
            _to_weight_matrix(
                [fit_binary_svm(group, targets) for group in targets_by_family.values()]
            ),
            families,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file."""
        families_json = json.dumps(
            [(family.name, family.languages) for family in self.families]
        )
        pairwise_weights = {
            f"duels_{i}": family.duels for i, family in enumerate(self.families)
        }
        save_arrays(
            spark,
            path,
            _MODEL_KIND,
            gates=self.gates,
            members=families_json,
            **pairwise_weights,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        arrays = load_arrays(spark, path, _MODEL_KIND)
        indexed_families = enumerate(json.loads(arrays["members"].item()))
        return cls(
            arrays["gates"],
            [
                _LanguageFamily(*family, arrays[f"duels_{i}"])
                for i, family in indexed_families
            ],
        )

    def identify(self, text: str) -> tuple[str, float, str | None]:
        """Return the predicted language, its probability and its family for a single text."""
        vector = _vectorise_text(text)
        if vector is None or not self.families:
            return UNDETERMINED, 0.0, None
        margins = _compute_margins(self.gates, vector)
        family = self.families[margins.argmax()]
        language, margin = family.decide(vector)
        return (
            language,
            _margin_to_probability(margins.max()) * _margin_to_probability(margin),
            family.name,
        )

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` (0 to 1) and ``family`` columns, based only on each row's full text.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
        Very long texts are counted in chunks, which does not affect the result. Ties go to the language code that
        sorts first. Rows are scored independently, so duplicates are preserved and empty input gives empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def identify_texts(texts: pa.Array) -> dict:
            return dict(
                zip(
                    ("lang_pred", "score", "family"),
                    zip(*map(broadcast_model.value.identify, as_list(texts))),
                )
            )

        return add_computed_columns(
            docs,
            clean_text(text_column),
            identify_texts,
            "lang_pred string, score double, family string",
        )
