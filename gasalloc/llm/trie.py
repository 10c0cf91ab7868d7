"""An Elias-Fano n-gram trie (Pibiri and Venturini, 2019) that is queried in place, without deserialization.

Each level stores its nodes in parent order as two monotone sequences: pointers to each parent's first child,
and the children's word ids, offset by the last value of the previous sibling group. Looking up a child is
therefore a successor search relative to its context. All searches are vectorized. Each level maps word hashes
to its own ids, so a trie can hold any vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from gasalloc.llm.ngram_blocks import DenseCodeMapping, prefix_bounds
from gasalloc.llm.words import lengths_to_offsets, find_run_bounds

_FORMAT_MAGIC = int.from_bytes(b"ef-trie2", "little")
_CODEBOOK_SIZE = 256
_KEYS_PER_SEARCH = 2**15
# Lookup table from byte value to the positions of its set bits, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    ~np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    1,
    stable=True,
)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing integer sequence encoded in about ``3 + log2(max_value / length)`` bits per value.

    The low ``width`` bits of each value are bit-packed in ``low``, and the high bits are unary-coded in
    ``high``. ``ones`` and ``zeros`` hold the cumulative bit counts before each 64-bit word of ``high``.
    """

    width: int
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        """Encode ``values`` into the sections read by :meth:`view`."""
        max_value = int(values[-1]) if len(values) else 0
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        # Groups of eight values are byte-aligned, so the k-th value has the same bit offset in every group.
        groups = np.zeros((len(values) // 8 + 1, 8), np.int64)
        groups.ravel()[: len(values)] = values & (1 << width) - 1
        low = np.zeros((len(groups), width + 8), np.uint8)
        for lane in range(8):
            byte, bit = divmod(lane * width, 8)
            low[:, byte : byte + 8] |= (
                (groups[:, lane] << bit).astype("<i8").view(np.uint8).reshape(-1, 8)
            )
        unary = np.zeros(((max_value >> width) + len(values) + 65) // 64 * 64, bool)
        unary[(values >> width) + np.arange(1, len(values) + 1)] = True
        high = np.packbits(unary, bitorder="little").view("<u8")
        ones = lengths_to_offsets(np.bitwise_count(high)).astype("<i4")
        zeros = (64 * np.arange(len(ones)) - ones).astype("<i4")
        return [
            np.array([width], np.uint8),
            np.append(low[:, :width], np.zeros(8, np.uint8)),
            high,
            ones,
            zeros,
        ]

    @classmethod
    def view(cls, sections: Iterator[np.ndarray]) -> EliasFano:
        width, low, high, ones, zeros = (next(sections) for _ in range(5))
        low_windows = np.ndarray(len(low) - 7, "<i8", low, strides=(1,))
        return cls(
            int(width[0]),
            low_windows,
            high.view("<u8"),
            ones.view("<i4"),
            zeros.view("<i4"),
        )

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return self.low[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the positions in ``high`` of the ones or zeros (per ``bit``) with the given ranks."""
        rank_index = self.ones if bit else self.zeros
        word_idx = (
            np.searchsorted(rank_index, ranks.astype(rank_index.dtype), "right") - 1
        )
        words = self.high[word_idx] if bit else ~self.high[word_idx]
        ranks = (ranks - rank_index[word_idx]).astype(np.uint8)
        offsets = np.zeros(len(word_idx), np.uint8)
        for half_width, dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
            lower_popcount = np.bitwise_count(words.astype(dtype))
            in_upper_half = ranks >= lower_popcount
            ranks -= lower_popcount * in_upper_half
            shift = in_upper_half * np.uint8(half_width)
            words >>= shift
            offsets += shift
        return (
            64 * word_idx
            + offsets
            + _SET_BIT_POSITIONS.take(
                (words & np.uint64(255)).view(np.int64) * 8 + ranks
            )
        )

    def access(self, indices: np.ndarray) -> np.ndarray:
        return self._select(indices, 1) - indices - 1 << self.width | self._low_bits(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        last_bucket = int(self.zeros[-1]) - 1
        buckets = np.minimum(targets >> self.width, last_bucket)
        target_low_bits = targets & (1 << self.width) - 1
        next_buckets = np.minimum(buckets + 1, last_bucket)
        indices = self._select(buckets, 0) - buckets
        ends = self._select(next_buckets, 0) - next_buckets
        active = np.flatnonzero(indices < ends)
        low = indices[active]
        high = ends[active]
        search_bits = target_low_bits[active]
        while len(active):
            middle = low + high >> 1
            is_below = self._low_bits(middle) < search_bits
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
            if not (pending := low < high).all():
                indices[active] = low
                pending = np.flatnonzero(pending)
                active = active[pending]
                low = low[pending]
                high = high[pending]
                search_bits = search_bits[pending]
        return indices, (indices < ends) & (self._low_bits(indices) == target_low_bits)


def _quantise(probabilities: np.ndarray) -> list[np.ndarray]:
    """Bin probabilities uniformly in log space; return a codebook of bin means and a one-byte code per value."""
    neg_logs = -np.log(probabilities.astype(np.float32))
    codes = (neg_logs * ((_CODEBOOK_SIZE - 1) / neg_logs.max(initial=1e-6))).astype(
        np.uint8
    )
    means = np.bincount(codes, probabilities, _CODEBOOK_SIZE) / np.maximum(
        np.bincount(codes, minlength=_CODEBOOK_SIZE), 1
    )
    return [means.astype("<f8"), codes]


def write_trie(
    file: BinaryIO, keys: np.ndarray, probabilities: np.ndarray, backoffs: np.ndarray
) -> None:
    """Serialize n-grams as a trie. ``keys`` must be sorted, distinct rows of word codes, with the context first.

    ``probabilities`` has one value per n-gram and ``backoffs`` has one per distinct context.
    """
    sections = [*_quantise(probabilities), *_quantise(backoffs)]
    order = keys.shape[1]
    for depth in reversed(range(order)):
        code_mapping, word_ids = DenseCodeMapping.of(keys[:, depth])
        word_ids += 1
        pointers = prefix_bounds(keys, depth)
        sections += [
            np.array([code_mapping.first], "<i8"),
            code_mapping.hashes.astype("<u8"),
        ]
        bases = lengths_to_offsets(word_ids[pointers[1:] - 1])[:-1]
        sections += EliasFano.encode(pointers)
        sections += EliasFano.encode(
            np.concatenate(([0], np.repeat(bases, np.diff(pointers)) + word_ids))
        )
        keys = keys[pointers[:-1], :depth]
    file.write(
        np.array(
            [
                _FORMAT_MAGIC,
                order,
                len(sections),
                *(section.nbytes for section in sections),
            ],
            "<i8",
        ).tobytes()
    )
    for section in sections:
        file.write(section.tobytes() + bytes(-section.nbytes % 8))


class Trie:
    """A zero-copy view of a trie written by :func:`write_trie`. Only the pages a lookup touches are read."""

    def __init__(self, buffer: pa.Buffer | bytes) -> None:
        magic, order, n_sections = np.frombuffer(buffer, "<i8", 3).tolist()
        if magic != _FORMAT_MAGIC:
            raise ValueError("this trie has another layout; train the model again")
        sizes = np.frombuffer(buffer, "<i8", n_sections, 24)
        starts = 8 * (3 + n_sections) + lengths_to_offsets(sizes + -sizes % 8)
        sections = (
            np.frombuffer(buffer, np.uint8, size, start)
            for size, start in zip(sizes, starts)
        )
        self._probabilities = next(sections).view("<f8"), next(sections)
        self._backoffs = next(sections).view("<f8"), next(sections)
        self._levels = []
        for _ in range(order):
            code_mapping = DenseCodeMapping(
                next(sections).view("<i8").item(), next(sections).view("<u8")
            )
            self._levels.insert(
                0, (code_mapping, EliasFano.view(sections), EliasFano.view(sections))
            )

    @property
    def predicted_hashes(self) -> np.ndarray:
        """The sorted hashes of the words that end an n-gram."""
        return self._levels[-1][0].hashes

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's probability (0 if missing) and its context's backoff weight (1 if missing).

        Adjacent keys share the search for their common prefix, so sorted input is fastest.
        """
        probabilities = np.zeros(len(keys))
        backoffs = np.ones(len(keys))
        n_lookups = len(keys) if len(self._probabilities[1]) else 0
        for start, end in pairwise([*range(0, n_lookups, _KEYS_PER_SEARCH), n_lookups]):
            *_, contexts, ngrams = self._descend(keys[start:end])
            for values, (codebook, codes), nodes in (
                (probabilities, self._probabilities, ngrams),
                (backoffs, self._backoffs, contexts),
            ):
                np.copyto(
                    values[start:end], codebook.take(codes[nodes]), where=nodes >= 0
                )
        return probabilities, backoffs

    def _descend(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the keys' node indices level by level, with -1 for missing prefixes."""
        nodes = np.zeros(len(keys), np.int64)
        for depth, (code_mapping, *level) in enumerate(self._levels):
            run_bounds = prefix_bounds(keys, depth + 1)
            word_ids = code_mapping.find(keys[:, depth][run_bounds[:-1]])
            nodes = np.repeat(
                _find_children(level, nodes[run_bounds[:-1]], word_ids),
                np.diff(run_bounds),
            )
            yield nodes


def _find_children(
    level: Sequence[EliasFano], parents: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Return the child node index for each (parent, word id) pair, or -1 if there is none."""
    pointers, ids = level
    run_bounds = find_run_bounds(parents)
    run_parents = np.maximum(parents[run_bounds[:-1]], 0)
    run_lengths = np.diff(run_bounds)
    # The ids have a leading 0 sentinel, so a sibling group's pointer indexes the last value of the previous group.
    bases = ids.access(pointers.access(run_parents))
    ends = pointers.access(run_parents + 1)
    indices, is_match = ids.successor(np.repeat(bases, run_lengths) + word_ids + 1)
    return np.where(
        is_match & (indices <= np.repeat(ends, run_lengths)) & (parents >= 0),
        indices - 1,
        -1,
    )
