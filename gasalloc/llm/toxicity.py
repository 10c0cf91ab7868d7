"""Detect toxic passages as maximal-scoring segments.

Each word is scored by its log-odds of occurring in a toxic versus a clean document, under a Dirichlet prior
(Monroe, Colaresi and Quinn, 2008). A linear scan finds every maximal-scoring segment (Ruzzo and Tompa, 1999).
Segment scores in clean text follow an extreme-value distribution (Karlin and Altschul, 1990). Using it as the
null distribution makes a short insult in a long text comparable with the same insult on its own.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    desc,
    explode,
    expr,
    left,
    lit,
    log,
    rint,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gasalloc import filesystem
from gasalloc.execution import (
    CheckpointedTable,
    measure,
    pin,
    releasing_shuffles,
    materialize_to_parquet,
)
from gasalloc.llm.documents import clean_text
from gasalloc.llm.model_files import load_arrays, save_arrays
from gasalloc.llm.tasks import add_computed_columns, map_batches, slice_bounds
from gasalloc.llm.words import (
    TokenizedTexts,
    as_list,
    extend_hash,
    hash_strings,
    find_run_bounds,
)
from gasalloc.operators.skew import skew_join

_MODEL_KIND = "toxicity model"
_SEPARATORS = string.punctuation + string.whitespace
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS.encode(), b" " * len(_SEPARATORS))
_TOKEN_PATTERN = re.compile(f"[^{re.escape(_SEPARATORS)}]+")
_TYPOGRAPHIC_MARKS = "¡«»¿–—‘’‚“”„…‹›"
# Word prefixes of these lengths serve as stems, so learned scores generalize to other forms of a word.
_STEM_LENGTHS = range(4, 9)
_WORD_END = " "
_SHINGLE_WORDS = 4
_WEIGHT_SCALE = 1024
_CALIBRATION_FOLDS = 4
_CALIBRATION_SCALE = 2**20
_PRIOR_SEGMENTS = 30
_MAX_EXCESS = 10.0
_MARKER_SCHEMA = "unit string, log_odds double"
_PASSAGES_TYPE = "array<struct<start: long, end: long, score: double, e_value: double>>"


class Segment(NamedTuple):
    """A span of words from index ``first`` to ``last`` (inclusive) and its total score."""

    first: int
    last: int
    score: float


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments of a sequence in order. Runs in linear time."""
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores)))
    positives = np.flatnonzero(scores > 0)
    # Each candidate is (first, last, prefix sum before, prefix sum after, index of nearest candidate starting lower).
    stack: list[tuple[int, int, float, float, int]] = []
    for last, low, high in zip(
        positives.tolist(),
        prefix_sums[positives].tolist(),
        prefix_sums[positives + 1].tolist(),
    ):
        first, lower_idx = last, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= low:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= high:
                break
            merge_idx = lower_idx
            first, _, low, _, lower_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, low, high, lower_idx))
    return [Segment(first, last, high - low) for first, last, low, high, _ in stack]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words on whitespace and punctuation."""
    normalized = [
        text.translate(_SEPARATORS_TO_SPACES)
        for text in as_list(texts.cast(pa.large_binary()))
    ]
    words = TokenizedTexts.of(pa.array(normalized, pa.large_string()))
    lowered = pc.utf8_trim(
        pc.utf8_lower(words.dictionary), _TYPOGRAPHIC_MARKS
    ).dictionary_encode()
    return replace(
        words,
        dictionary=lowered.dictionary,
        codes=lowered.indices.to_numpy().astype(np.int64)[words.codes],
    )


def _extract_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return the forms of each word that can match a marker: the full word and its stems."""
    full_words = pc.binary_replace_slice(words, 2**31, 2**31, _WORD_END)
    return [
        full_words,
        *(pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds for the ``markers`` (toxic words and stems) and all other words, plus the null score distribution.

    A clean text of n words is expected to have ``n * exp(log_rate - decay * s)`` segments that score s or more.
    Markers beyond the broadcast limit are stored in the ``overflow`` table and scored the same way.
    """

    markers: dict[str, float]
    neutral: float
    toxic_share: float
    log_rate: float = 0.0
    decay: float = 1.0
    overflow: CheckpointedTable | None = None

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        label_column: str = "label",
        text_column: str = "text",
        prior: float = 1.0,
        min_evidence: float = 7.5,
        min_log_odds: float = 2.5,
        max_markers: int = 100_000,
    ) -> ToxicityModel:
        """Train a model on all rows labelled 0 or 1, aggregating the counts in Spark.

        ``prior`` is the Dirichlet pseudo-count per word, in documents. A word or stem becomes a marker if its
        log-odds reach ``min_log_odds`` and its log-likelihood ratio reaches ``min_evidence``. The top ``max_markers``
        by that ratio are broadcast and the rest are joined to the texts; the split does not affect scores.
        Near-duplicates are weighted as one document so that their incidental words are not selected as markers.
        A quarter of the clean texts are held out for calibration. If either label is absent, the model has no
        markers and every text scores 0.
        """
        label = col(label_column).try_cast("int")
        df = examples.select(
            label.alias("label"), clean_text(text_column).alias("text")
        ).where("label IN (0, 1)")
        with releasing_shuffles(examples.sparkSession):
            df = materialize_to_parquet(
                add_computed_columns(
                    df, col("text"), _compute_sketches, "sketch long, n_words long"
                ),
                "examples",
            )
            is_holdout = expr(
                f"label = 0 AND pmod(xxhash64(sketch), {_CALIBRATION_FOLDS}) = 0"
            )
            [(toxic_share,)] = df.agg(
                expr("(count_if(label = 1) + 1) / (count(*) + 2)")
            ).collect()
            doc_freqs = materialize_to_parquet(
                _count_document_frequencies(df.where(~is_holdout)), "votes"
            )
            markers, neutral, overflow = _select_markers(
                doc_freqs, prior, min_evidence, min_log_odds, max_markers
            )
            return cls(markers, neutral, toxic_share, overflow=overflow)._calibrated(
                df.where(is_holdout)
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path`` and any ``overflow`` to the folder ``<path>.markers``. Neither may exist yet."""
        if filesystem.exists(spark, path):
            raise FileExistsError(f"{path} exists already")
        if self.overflow:
            self.overflow.rows.write.parquet(f"{path}.markers")
        fields = asdict(replace(self, overflow=None)) | {
            "overflow": bool(self.overflow)
        }
        save_arrays(spark, path, _MODEL_KIND, fields=json.dumps(fields))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        fields = json.loads(load_arrays(spark, path, _MODEL_KIND)["fields"].item())
        if fields.pop("overflow", False):
            fields["overflow"] = measure(
                spark.read.schema(_MARKER_SCHEMA).parquet(f"{path}.markers")
            )
        return cls(**fields)

    def _calibrated(self, clean_df: DataFrame) -> ToxicityModel:
        """Return a copy with the null distribution fitted to all segments of the clean texts.

        Near-duplicates are averaged and counted as one text. No segment scores below the minimum marker
        log-odds, so the distribution starts there. In theory, true log-odds give a decay of 1 and a rate close
        to the penalty per neutral word. This prior is weighted as ``_PRIOR_SEGMENTS`` observed segments for
        the decay and as one segment for the rate.
        """
        overflow_min = (
            self.overflow.rows.agg(F.min("log_odds")).first() if self.overflow else ()
        )
        min_score = min([*self.markers.values(), *overflow_min], default=0.0)

        def compute_segment_stats(model: ToxicityModel, texts: pa.Array) -> dict:
            excesses = [
                [min(segment.score - min_score, _MAX_EXCESS) for segment in segments]
                for _, segments in model._search(texts)
            ]
            return {
                "n_segments": list(map(len, excesses)),
                "excess": list(map(math.fsum, excesses)),
            }

        stats_df = self._annotate(
            clean_df,
            col("text"),
            compute_segment_stats,
            "n_segments long, excess double",
        )
        n_words, n_segments, excess = _sum_sketch_means(
            stats_df, "n_words", "n_segments", "excess"
        )
        decay = (n_segments + _PRIOR_SEGMENTS) / (excess + _PRIOR_SEGMENTS)
        exposure = n_words + math.exp(min(min_score, _MAX_EXCESS)) / -self.neutral
        return replace(
            self,
            log_rate=math.log((n_segments + 1) / exposure) + decay * min_score,
            decay=decay,
        )

    def _annotate(
        self,
        df: DataFrame,
        text: Column,
        compute: Callable[[ToxicityModel, pa.Array], dict],
        schema: str,
    ) -> DataFrame:
        """Add columns by calling ``compute`` on each slice of texts with a model that includes all their markers."""
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            replace(self, overflow=None)
        )
        if not self.overflow:
            return add_computed_columns(
                df, text, lambda texts: compute(broadcast_model.value, texts), schema
            )

        def compute_with_overflow(json_rows: pa.Array) -> dict:
            rows = list(map(json.loads, as_list(json_rows)))
            overflow_markers = {
                form: log_odds
                for row in rows
                for form, log_odds in (row.get("markers") or {}).items()
            }
            model = replace(
                broadcast_model.value,
                markers=broadcast_model.value.markers | overflow_markers,
            )
            return compute(
                model, pa.array([row["text"] for row in rows], pa.large_string())
            )

        json_col = to_json(struct("text", "markers"))
        result_df = add_computed_columns(
            _join_markers(df, text, self.overflow),
            json_col,
            compute_with_overflow,
            schema,
        )
        new_columns = {
            name: result_df[name] for name in StructType.fromDDL(schema).names
        }
        columns = {name: result_df["row"][name] for name in df.columns} | new_columns
        return result_df.select(
            *(column.alias(name) for name, column in columns.items())
        )

    @cached_property
    def _table(self) -> tuple[pa.Array, np.ndarray]:
        return pa.array(self.markers.keys(), pa.large_string()), np.array(
            [*self.markers.values(), self.neutral]
        )

    def _search(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield each text's word count and maximal segments. A word takes the highest score of its markers."""
        words, (marker_forms, log_odds) = _tokenize(texts), self._table
        forms = _extract_word_forms(words.dictionary)
        vocab_scores = np.max(
            [
                log_odds[pc.index_in(form, marker_forms).fill_null(-1).to_numpy()]
                for form in forms
            ],
            axis=0,
        )
        scores = vocab_scores[words.codes]
        marker_counts = words.total(vocab_scores > 0)
        for (start, end), has_marker in zip(
            pairwise(words.bounds.tolist()), marker_counts
        ):
            yield end - start, (
                find_maximal_segments(scores[start:end]) if has_marker else []
            )

    def _judge(
        self, text: pa.Scalar, n_words: int, segments: list[Segment], max_e_value: float
    ) -> tuple[float, list]:
        """Return the probability that a text is toxic and its statistically significant passages."""
        if not segments:
            return 0.0, []
        normalized_scores = [
            self.decay * segment.score - self.log_rate - math.log(n_words)
            for segment in segments
        ]
        significant = [
            pair
            for pair in zip(segments, normalized_scores)
            if pair[1] >= -math.log(max_e_value)
        ]
        endpoints = {
            idx for segment, _ in significant for idx in (segment.first, segment.last)
        }
        tokens = _TOKEN_PATTERN.finditer(text.as_py()) if endpoints else ()
        spans = {
            idx: token.span() for idx, token in enumerate(tokens) if idx in endpoints
        }
        passages = [
            (spans[first][0], spans[last][1], score, math.exp(-normalized_score))
            for (first, last, score), normalized_score in significant
        ]
        # The Bayes factor against the null hypothesis is at most 1 / (-e p ln p) (Sellke et al., 2001).
        log_p = min(_log_p_value(normalized_scores), -1.0)
        log_odds = (
            math.log(self.toxic_share / (1 - self.toxic_share))
            - 1
            - log_p
            - math.log(-log_p)
        )
        return 1 / (1 + math.exp(-log_odds)), passages

    def score(
        self,
        docs: DataFrame,
        text_column: str = "text",
        threshold: float = 0.7,
        max_e_value: float = 0.05,
    ) -> DataFrame:
        """Add the columns ``score`` (toxicity probability), ``passages`` (toxic spans) and ``predicted``.

        Each passage has ``start`` and exclusive ``end`` character offsets, a ``score`` and an ``e_value``: the
        expected number of segments scoring at least as high in a clean text of the same length. All passages up
        to ``max_e_value`` are returned, regardless of position or text length. Null texts, empty texts and texts
        without markers score 0. Rows are scored independently, so identical texts get identical scores and
        empty input produces empty output.
        """

        def score_texts(model: ToxicityModel, texts: pa.Array) -> dict:
            results = [
                model._judge(text, *matches, max_e_value)
                for text, matches in zip(texts, model._search(texts))
            ]
            return dict(zip(("score", "passages"), zip(*results)))

        scored_df = self._annotate(
            docs,
            clean_text(text_column),
            score_texts,
            f"score double, passages {_PASSAGES_TYPE}",
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def _join_markers(
    df: DataFrame, text: Column, marker_table: CheckpointedTable
) -> DataFrame:
    """Return each ``row`` with its ``text`` and a map of the matching ``markers``, or null if none match.

    The join key is a hash of the text. A collision only adds extra markers to the map, which is harmless.
    """

    def extract_distinct_forms(texts: pa.Array) -> dict:
        words = _tokenize(texts)
        forms = list(zip(*map(as_list, _extract_word_forms(words.dictionary))))
        codes = words.codes.tolist()
        code_sets = (
            set(codes[start:end]) for start, end in pairwise(words.bounds.tolist())
        )
        return {
            "units": [
                list({form for code in code_set for form in forms[code]})
                for code_set in code_sets
            ]
        }

    keyed_df = df.select(
        xxhash64(text).alias("key"), text.alias("text"), struct("*").alias("row")
    )
    forms_df = add_computed_columns(
        keyed_df, col("text"), extract_distinct_forms, "units array<string>"
    )
    matches_df = skew_join(
        forms_df.select("key", explode("units").alias("unit")), marker_table, ["unit"]
    )
    markers_by_key = matches_df.groupBy("key").agg(
        expr("map_from_entries(collect_set(struct(unit, log_odds))) AS markers")
    )
    with releasing_shuffles(df.sparkSession):
        markers_by_key = measure(materialize_to_parquet(markers_by_key, "hits"))
    return skew_join(keyed_df, markers_by_key, ["key"], "left")


def _log_p_value(normalized_scores: list[float]) -> float:
    """Return the log p-value of the top r segments under the clean-text null distribution, minimized over r.

    The top score follows a Gumbel distribution. The top r scores with sum t have a tail probability of about
    exp(-t) t^(r-1) / (r! (r-1)!) (Karlin and Altschul, 1993). Each additional segment is penalized by a factor of 2.
    """
    top_score, *other_scores = sorted(normalized_scores, reverse=True)
    log_p = (
        -top_score
        if top_score > 20
        else math.log(-math.expm1(-math.exp(-max(top_score, -20))))
    )
    total = top_score
    for n_added, score in enumerate((other for other in other_scores if other > 1), 1):
        total += score
        log_p = min(
            log_p,
            n_added * math.log(2 * total)
            - total
            - math.lgamma(n_added + 2)
            - math.lgamma(n_added + 1),
        )
    return log_p


def _compute_sketches(texts: pa.Array) -> dict:
    """Compute each text's shingle MinHash and word count. Near-duplicates are likely to share a MinHash."""
    words = _tokenize(texts)
    hashes = hash_strings(words.dictionary)[words.codes]
    shingles = hashes
    for offset in range(1, _SHINGLE_WORDS):
        in_bounds = np.arange(len(hashes)) + offset < words.bounds[words.owners + 1]
        shingles = extend_hash(shingles, np.roll(hashes, -offset) * in_bounds)
    sketches = [
        shingles[start:end].view(np.int64).min(initial=2**63 - 1)
        for start, end in pairwise(words.bounds)
    ]
    return {"sketch": sketches, "n_words": words.counts}


def _sum_sketch_means(df: DataFrame, *columns: str) -> list[float]:
    """Sum each column's per-``sketch`` means. Fixed-point arithmetic makes the result independent of row order."""
    scaled = {
        name: rint(col(name) * _CALIBRATION_SCALE).cast("decimal(28, 0)")
        for name in columns
    }
    sketch_means = df.groupBy("sketch").agg(
        *(avg(scaled[name]).alias(name) for name in columns)
    )
    [sums] = sketch_means.agg(*map(F.sum, columns)).collect()
    return [float(total or 0) / _CALIBRATION_SCALE for total in sums]


def _count_document_frequencies(df: DataFrame) -> DataFrame:
    """Compute weighted ``toxic`` and ``clean`` document frequencies per ``word``. Integer weights keep sums exact."""
    duplicate_counts = pin(df.groupBy("sketch", "label").count().where("count > 1"))
    weighted_df = skew_join(
        df, duplicate_counts, ["sketch", "label"], "left"
    ).selectExpr(
        "text", "label", f"ceil({_WEIGHT_SCALE} / coalesce(count, 1)) AS weight"
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[bounds] for batch in batches for bounds in slice_bounds(batch["text"])
        ):
            words = _tokenize(chunk["text"])
            vocab = words.dictionary.cast(pa.string())
            doc_word_pairs = np.sort(words.owners * len(vocab) + words.codes)
            doc_indices, codes = np.divmod(
                doc_word_pairs[find_run_bounds(doc_word_pairs)[:-1]], len(vocab)
            )
            bins = 2 * codes + chunk["label"].to_numpy()[doc_indices]
            counts = np.bincount(
                bins, chunk["weight"].to_numpy()[doc_indices], 2 * len(vocab)
            ).astype(np.int64)
            yield pa.record_batch(
                {"word": vocab, "toxic": counts[1::2], "clean": counts[::2]}
            )

    counts_df = map_batches(
        weighted_df, compute_partial_counts, "word string, toxic long, clean long"
    )
    return counts_df.groupBy("word").agg(
        *((F.sum(name) / _WEIGHT_SCALE).alias(name) for name in ("toxic", "clean"))
    )


def _select_markers(
    doc_freqs: DataFrame,
    prior: float,
    min_evidence: float,
    min_log_odds: float,
    max_markers: int,
) -> tuple[dict[str, float], float, CheckpointedTable | None]:
    """Return the log-odds of the top markers by evidence, the pooled neutral log-odds, and any overflow markers."""
    [(total_toxic, total_clean)] = doc_freqs.agg(
        F.sum("toxic"), F.sum("clean")
    ).collect()
    if not total_toxic or not total_clean:
        return {}, -1.0, None
    stems = (
        when(F.length("word") >= length, left("word", lit(length)))
        for length in _STEM_LENGTHS
    )
    forms_df = doc_freqs.withColumn(
        "unit", explode(array(concat("word", lit(_WORD_END)), *stems))
    ).dropna()
    form_freqs = forms_df.groupBy("unit").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    toxic = col("toxic")
    clean = col("clean")
    toxic_share = total_toxic / (total_toxic + total_clean)

    def log_likelihood_term(count: Column, expected_share: float) -> Column:
        return when(
            count > 0, count * log(count / (toxic + clean) / expected_share)
        ).otherwise(0.0)

    scored_df = form_freqs.withColumns(
        {
            "log_odds": log(
                (toxic / toxic_share + prior) / (clean / (1 - toxic_share) + prior)
            ),
            "evidence": log_likelihood_term(toxic, toxic_share)
            + log_likelihood_term(clean, 1 - toxic_share),
        }
    )
    markers_df = materialize_to_parquet(
        scored_df.where(
            (scored_df.log_odds >= min_log_odds) & (scored_df.evidence >= min_evidence)
        ),
        "markers",
    )
    full_word_sums = (
        F.sum(when(col("unit").endswith(_WORD_END), count)) for count in (toxic, clean)
    )
    [(n_markers, marker_toxic, marker_clean)] = markers_df.agg(
        F.count("*"), *map(zeroifnull, full_word_sums)
    ).collect()
    neutral_toxic = total_toxic - marker_toxic
    neutral_clean = total_clean - marker_clean
    neutral_log_odds = math.log(
        (neutral_toxic / toxic_share + prior)
        / (neutral_clean / (1 - toxic_share) + prior)
    )
    top_df = (
        markers_df.orderBy(desc("evidence"), "unit")
        .limit(max_markers)
        .select("unit", "log_odds")
    )
    overflow_df = markers_df.join(top_df.select("unit"), "unit", "left_anti").select(
        "unit", "log_odds"
    )
    return (
        dict(top_df.collect()),
        min(neutral_log_odds, -0.001),
        pin(overflow_df) if n_markers > max_markers else None,
    )
