"""Quality filters based on tokenizer fertility metrics from public vocabularies.

Prose in a given language has a stable characters-per-token ratio, little byte fallback and high token
diversity. Symbol runs, encoded data and mojibake produce too many tokens, while spam has too few distinct
ones. Typical values vary by language and script, so each combination has its own bounds.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    greatest,
    least,
    lit,
    try_element_at,
)

from gasalloc.execution import pin, materialize_to_parquet
from gasalloc.llm.documents import clean_text
from gasalloc.llm.tasks import add_computed_columns
from gasalloc.llm.words import (
    TokenizedTexts,
    as_list,
    to_code_points,
    lengths_to_offsets,
    ranges,
    find_run_bounds,
    sum_runs,
)
from gasalloc.operators.skew import skew_join


class MetricBounds(NamedTuple):
    """Thresholds that a text's token metrics must satisfy."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_token_entropy: float


NO_SCRIPT, OTHER_SCRIPT = "None", "Other"

# Loose bounds that cover every language in a script. Vocabularies use byte fallback for poorly covered scripts.
SCRIPT_BOUNDS = {
    "Latin": MetricBounds(1.2, 8.0, 0.3, 0.6),
    "Cyrillic": MetricBounds(1.0, 8.0, 0.3, 0.6),
    "Greek": MetricBounds(0.7, 6.0, 0.3, 0.5),
    "Arabic": MetricBounds(0.6, 6.0, 0.5, 0.5),
    "Hebrew": MetricBounds(0.6, 6.0, 0.5, 0.5),
    "Devanagari": MetricBounds(0.4, 6.0, 0.7, 0.45),
    "Thai": MetricBounds(0.4, 6.0, 0.7, 0.45),
    "Hangul": MetricBounds(0.4, 4.0, 0.7, 0.5),
    "Han": MetricBounds(0.4, 4.0, 0.8, 0.6),
    "Hiragana": MetricBounds(0.4, 4.0, 0.7, 0.5),
    "Katakana": MetricBounds(0.4, 4.0, 0.7, 0.5),
    OTHER_SCRIPT: MetricBounds(0.2, 6.0, 1.0, 0.3),
}

_SCRIPTS = [NO_SCRIPT, *reversed(SCRIPT_BOUNDS)]
_METRIC_COLUMNS = ("chars_per_token", "fallback_share", "token_entropy")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in _METRIC_COLUMNS),
        "script string",
    ]
)
_SYMBOLS = to_code_points("#*$%&|<>")
_TIKTOKEN_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_SPAN_LENGTH = 1000
# Entropy is normalised by log2 of the text's token count, with the count capped at this value.
_ENTROPY_TOKENS = 256
_BINS_PER_UNIT = 500


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a SentencePiece ``.model`` file or a ``.tiktoken`` rank file."""

    suffix: str
    content: bytes

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a vocabulary file. The file only needs to exist on the driver."""
        if Path(path).suffix not in (".model", ".tiktoken"):
            raise ValueError(f"{path} is neither a .model nor a .tiktoken file")
        return cls(Path(path).suffix, Path(path).read_bytes())

    @cached_property
    def _loaded(self) -> tuple[Callable[[list[str]], list[list[int]]], np.ndarray]:
        """A function that encodes each word with a leading space, and a mask of byte-fallback token IDs."""
        if self.suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            is_fallback = [
                processor.is_byte(token_id) or processor.is_unknown(token_id)
                for token_id in range(len(processor))
            ]
            return lambda words: processor.encode(words, num_threads=1), np.array(
                is_fallback
            )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.content.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_TIKTOKEN_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        is_fallback = np.zeros(encoding.n_vocab, bool)
        is_fallback[
            [
                rank
                for token, rank in ranks.items()
                if token.decode(errors="ignore").encode() != token
            ]
        ] = True
        return (
            lambda words: [encoding.encode_ordinary(f" {word}") for word in words],
            is_fallback,
        )

    def measure(
        self, words: TokenizedTexts, unique_words: list[str], word_chars: np.ndarray
    ) -> np.ndarray:
        """Compute the three token metrics per text. Words are encoded individually, so whitespace has no effect."""
        encode, is_fallback = self._loaded
        encoded = encode([word[:_MAX_SPAN_LENGTH] for word in unique_words])
        # BPE merging can be quadratic in word length, so encode very long words in chunks.
        for word_index in np.flatnonzero(
            pc.utf8_length(words.dictionary).to_numpy() > _MAX_SPAN_LENGTH
        ):
            starts = range(
                _MAX_SPAN_LENGTH, len(unique_words[word_index]), _MAX_SPAN_LENGTH
            )
            encoded[word_index] += chain(
                *encode(
                    [
                        unique_words[word_index][start : start + _MAX_SPAN_LENGTH]
                        for start in starts
                    ]
                )
            )
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        offsets = lengths_to_offsets(lengths)
        ids = np.fromiter(chain.from_iterable(encoded), np.int64, offsets[-1])

        n_tokens = np.maximum(words.total(lengths), 1)
        tokens_per_word = lengths[words.codes]
        text_token_keys = np.sort(
            np.repeat(words.owners * len(is_fallback), tokens_per_word)
            + ids[ranges(offsets[words.codes], tokens_per_word)]
        )
        run_bounds = find_run_bounds(text_token_keys)
        text_indices = text_token_keys[run_bounds[:-1]] // len(is_fallback)
        token_probs = np.diff(run_bounds) / n_tokens[text_indices]
        entropy = np.bincount(
            text_indices, -token_probs * np.log2(token_probs), words.n_texts
        )
        return np.array(
            [
                word_chars / n_tokens,
                words.total(sum_runs(is_fallback[ids], offsets)) / n_tokens,
                entropy / np.log2(np.clip(n_tokens, 2, _ENTROPY_TOKENS)),
            ]
        )


@cache
def _build_script_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to its script's index in ``_SCRIPTS``, or 0 for non-letters."""
    table = np.zeros(0x10000, np.uint8)
    bmp_chars = "".join(map(chr, range(0x10000)))
    for script_index, script in enumerate(_SCRIPTS[1:], 1):
        letter_pattern = (
            r"\p{L}+" if script == OTHER_SCRIPT else rf"(?V1)[\p{{L}}&&\p{{{script}}}]+"
        )
        for match in regex.finditer(letter_pattern, bmp_chars):
            table[match.start() : match.end()] = script_index
    return table


def _count_repeated_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    ngram_ids = words.owners[starts] * len(words.dictionary) + words.codes[starts]
    for offset in (1, 2):
        extended_keys = pa.array(
            ngram_ids * len(words.dictionary) + words.codes[starts + offset]
        )
        ngram_ids = (
            extended_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    repeat_mask = np.zeros(len(words.codes), bool)
    repeat_mask[starts] = repeat_mask[starts + 1] = repeat_mask[starts + 2] = True
    return sum_runs(repeat_mask, words.bounds)


def _compute_text_metrics(texts: pa.Array, vocabularies: Sequence[Vocabulary]) -> dict:
    words = TokenizedTexts.of(texts)
    unique_words = as_list(words.dictionary)
    lengths = pc.utf8_length(words.dictionary).to_numpy()
    code_points = to_code_points("".join(unique_words))
    offsets = lengths_to_offsets(lengths)
    word_chars = words.total(lengths)

    scripts = np.maximum.reduceat(
        _build_script_table().take(code_points, mode="clip"), offsets[:-1]
    )
    text_script_keys = words.owners * len(_SCRIPTS) + scripts[words.codes]
    chars_by_script = np.bincount(
        text_script_keys,
        (lengths * (scripts > 0))[words.codes],
        words.n_texts * len(_SCRIPTS),
    )
    metrics = np.mean(
        [
            vocabulary.measure(words, unique_words, word_chars)
            for vocabulary in vocabularies
        ],
        axis=0,
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": words.total(sum_runs(np.isin(code_points, _SYMBOLS), offsets)),
        "n_dup_lines": list(
            map(_count_repeated_lines, as_list(texts.cast(pa.large_binary())))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "script": np.array(_SCRIPTS)[
            chars_by_script.reshape(words.n_texts, -1).argmax(axis=1)
        ],
        **dict(zip(_METRIC_COLUMNS, metrics)),
    }


def measure_fertility(
    docs: DataFrame, vocabularies: Sequence[Vocabulary], text_column: str = "text"
) -> DataFrame:
    """Add basic counts, the three token metrics averaged over the vocabularies, and the dominant ``script``.

    ``word_chars`` counts characters in words, ``n_symbols`` occurrences of ``#*$%&|<>``, ``n_dup_lines`` lines
    that duplicate an earlier one, and ``n_repeat_words`` words in repeated trigrams. All counts and metrics
    cover the full text and are 0 for null or empty text.
    """
    if not vocabularies:
        raise ValueError("at least one vocabulary is needed")
    broadcast_vocabs = docs.sparkSession.sparkContext.broadcast(
        [Vocabulary(vocab.suffix, vocab.content) for vocab in vocabularies]
    )
    return add_computed_columns(
        docs,
        clean_text(text_column),
        lambda texts: _compute_text_metrics(texts, broadcast_vocabs.value),
        _SCHEMA,
    )


@dataclass(frozen=True)
class FilterRules:
    """Base filter thresholds and the settings for fitting per-language metric bounds.

    A language's bounds extend ``fence`` interquartile ranges beyond its quartiles (Tukey's fences). They always
    include the tolerances around the median (relative for length and entropy, absolute for fallback), which avoids
    overfitting to languages with few documents or many duplicates. They are clamped to the script's bounds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 2.0
    length_tolerance: float = 0.2
    entropy_tolerance: float = 0.12
    fallback_tolerance: float = 0.1
    script_bands: Mapping[str, MetricBounds] | None = None


def apply_filter_rules(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: FilterRules = FilterRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str | None = "lang",
) -> DataFrame:
    """Return each row's ID, :func:`measure_fertility` metrics, ``base_failed``, ``kept`` and rejection ``reason``.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. All remaining texts
    are used to fit bounds per language and script from exact histograms, and are then checked against those bounds.
    Rows without a language are grouped by script, and texts without letters are rejected. Null IDs, duplicate IDs and
    duplicate texts get no special handling. Other columns are ignored, and empty input produces empty output.
    """
    language = col(language_column) if language_column else lit(None)
    input_df = docs.select(
        col(id_column).alias("id"),
        language.cast("string").alias("language"),
        col(text_column).alias("text"),
    )
    metrics_df = materialize_to_parquet(
        measure_fertility(input_df, vocabularies).drop("text"), "fertility"
    ).selectExpr(
        "*",
        "struct(language, script) AS band",
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
    )
    with_bounds_df = skew_join(
        metrics_df,
        pin(_fit_metric_bounds(metrics_df.where("NOT base_failed"), rules)),
        ["band"],
        "left",
    )
    reason = expr(
        f"""CASE WHEN base_failed THEN if(n_words < {rules.min_words}, 'too_short', 'repetitive')
                 WHEN script = '{NO_SCRIPT}' THEN 'no_letters'
                 WHEN fallback_share > max_fallback_share THEN 'byte_fallback'
                 WHEN chars_per_token < min_chars_per_token THEN 'short_tokens'
                 WHEN chars_per_token > max_chars_per_token THEN 'long_tokens'
                 WHEN token_entropy < min_token_entropy THEN 'low_entropy' END"""
    )
    status_columns = [
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    ]
    return with_bounds_df.select(
        col("id").alias(id_column),
        *_COUNT_COLUMNS,
        *status_columns,
        "script",
        *_METRIC_COLUMNS,
    )


def _fit_metric_bounds(metrics_df: DataFrame, rules: FilterRules) -> DataFrame:
    """Fit bounds per ``band`` (language and script), aggregating to histograms first to handle groups of any size."""
    stack_args = ", ".join(f"'{name}', {name}" for name in _METRIC_COLUMNS)
    unpivoted_df = metrics_df.selectExpr(
        "band", f"stack({len(_METRIC_COLUMNS)}, {stack_args}) AS (measure, value)"
    )
    binned_value = (F.round(col("value") * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias(
        "value"
    )
    metric_window = Window.partitionBy("band", "measure")
    cumulative_share = F.sum("count").over(metric_window.orderBy("value")) / F.sum(
        "count"
    ).over(metric_window)
    cdf_df = (
        unpivoted_df.groupBy("band", "measure", binned_value)
        .count()
        .withColumn("share", cumulative_share)
    )

    def compute_bounds(
        metric: str, rel_tol: float = 0.0, abs_tol: float = 0.0
    ) -> tuple[Column, Column]:
        quartiles = (
            f"min(value) FILTER (WHERE measure = '{metric}' AND share >= {k} / 4)"
            for k in (1, 2, 3)
        )
        q1, median, q3 = map(expr, quartiles)
        iqr_margin = rules.fence * (q3 - q1)
        tolerance = rel_tol * median + abs_tol
        return least(q1 - iqr_margin, median - tolerance), greatest(
            q3 + iqr_margin, median + tolerance
        )

    bounds_by_script = SCRIPT_BOUNDS | dict(rules.script_bands or {})
    bounds_map = create_map(
        *chain(
            *(
                (lit(script), lit([*map(float, bounds)]))
                for script, bounds in bounds_by_script.items()
            )
        )
    )
    script_bounds = MetricBounds(
        *(
            try_element_at(bounds_map, col("band.script"))[position]
            for position in range(len(MetricBounds._fields))
        )
    )
    min_chars, max_chars = compute_bounds("chars_per_token", rules.length_tolerance)
    _, max_fallback = compute_bounds("fallback_share", abs_tol=rules.fallback_tolerance)
    min_entropy, _ = compute_bounds("token_entropy", rules.entropy_tolerance)
    return cdf_df.groupBy("band").agg(
        greatest(min_chars, script_bounds.min_chars_per_token).alias(
            "min_chars_per_token"
        ),
        least(max_chars, script_bounds.max_chars_per_token).alias(
            "max_chars_per_token"
        ),
        least(max_fallback, script_bounds.max_fallback_share).alias(
            "max_fallback_share"
        ),
        greatest(min_entropy, script_bounds.min_token_entropy).alias(
            "min_token_entropy"
        ),
    )
