"""Tokenize a batch of texts into arrays of words.

A word is a run of characters other than the space and U+0009 to U+000D. Words are dictionary-encoded
per batch, so word-level features are computed only once for each distinct word in the batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd 64-bit multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's words, in order: ``codes`` index into ``dictionary``, and ``owners`` holds each word's text index."""

    dictionary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        text_indices = pc.list_parent_indices(word_lists)
        non_empty = pc.not_equal(pc.binary_length(words), 0)
        if non_empty.false_count:
            words = words.filter(non_empty)
            text_indices = text_indices.filter(non_empty)
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            text_indices.to_numpy(),
            len(texts),
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        """Word offsets: text ``i`` spans ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive)."""
        return np.searchsorted(self.owners, np.arange(self.n_texts + 1))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def total(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum over each text's words, given one value per dictionary entry."""
        return sum_runs(entry_values[self.codes], self.bounds)


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``bounds``, which must end at ``len(values)``. Empty runs sum to 0."""
    sums = np.zeros(
        (len(bounds) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets starting at 0."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def extend_hash(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return each sequence's hash after appending one item."""
    mixed = hashes * _GOLDEN_RATIO_64 + items
    mixed ^= mixed >> np.uint64(29)
    mixed *= _HASH_MIX_MULTIPLIER
    return mixed


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def as_list(strings: pa.Array) -> list:
    """Convert an Arrow string or binary array to a Python list."""
    return strings.to_numpy(zero_copy_only=False).tolist()
