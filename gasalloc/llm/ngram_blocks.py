"""Extract n-grams from texts and partition them by model shard.

An n-gram is a row of unsigned 64-bit codes: the context words, nearest first, followed by the
predicted word. A word's code is its short id if it is in the lexicon, and its hash otherwise.
Each batch's n-grams are serialized into one block per shard, which is much cheaper than one row per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from gasalloc.llm.tasks import slice_bounds
from gasalloc.llm.words import (
    TokenizedTexts,
    as_list,
    extend_hash,
    hash_strings,
    lengths_to_offsets,
    find_run_bounds,
)

# Reserved ids: BOUNDARY ends a text and pads the context at its start; RARE is a placeholder for a word hash.
BOUNDARY, RARE = 0, 1
FIRST_WORD_ID = 2
MAX_ID_BITS = 24
MIN_WORD_HASH = 2**MAX_ID_BITS

_HEADER_BYTES = 4
_COMPRESSION_THRESHOLD = 256
_UNCOMPRESSED_MARKER = b"="
_UNPACK_BATCH_BYTES = 1024 * 1024


def lowercase_and_hash_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the ASCII-lowercased, tokenized texts and a 64-bit hash for each dictionary entry."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = hash_strings(words.dictionary)
    hashes[hashes < MIN_WORD_HASH] += MIN_WORD_HASH
    return words, hashes.view(np.int64)


@dataclass(frozen=True)
class DenseCodeMapping:
    """Order-preserving map from codes to dense indices: ids are unchanged, and sorted ``hashes`` start at ``first``."""

    first: int
    hashes: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> tuple[DenseCodeMapping, np.ndarray]:
        """Build a mapping for the codes and return it with each code's dense index."""
        is_hash = codes >= MIN_WORD_HASH
        indices = np.where(is_hash, 0, codes).view(np.int64)
        first_hash_index = int(indices.max(initial=0)) + 1
        hashes, ranks = np.unique(codes[is_hash], return_inverse=True)
        indices[is_hash] = first_hash_index + ranks
        return cls(first_hash_index, hashes), indices

    @property
    def size(self) -> int:
        return self.first + len(self.hashes)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's dense index, or ``size`` for unknown codes."""
        indices = np.where(codes < self.first, codes, self.size).view(np.int64)
        if len(self.hashes):
            hash_rows = np.flatnonzero(codes >= MIN_WORD_HASH)
            positions = np.minimum(
                np.searchsorted(self.hashes, codes[hash_rows]), len(self.hashes) - 1
            )
            indices[hash_rows] = np.where(
                self.hashes[positions] == codes[hash_rows],
                self.first + positions,
                self.size,
            )
        return indices


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary of sorted word ``hashes`` and their ``ids``, with training ``counts`` indexed by id."""

    hashes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    order: int
    shard_tokens: int

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)

    @property
    def n_shards(self) -> int:
        return int(self.counts.sum()) // self.shard_tokens + 1

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        ids = np.full(len(hashes), RARE)
        if len(self.hashes):
            sort_indices = np.argsort(hashes)
            positions = np.minimum(
                np.searchsorted(self.hashes, hashes[sort_indices]), len(self.hashes) - 1
            )
            ids[sort_indices] = np.where(
                self.hashes[positions] == hashes[sort_indices],
                self.ids[positions],
                RARE,
            )
        return ids

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token and the index of the text it belongs to."""
        words, hashes = lowercase_and_hash_words(texts)
        ids = self.ids_of(hashes)
        tokens = np.full(len(words.codes) + len(texts), BOUNDARY)
        tokens[np.arange(len(words.codes)) + words.owners] = np.where(
            ids == RARE, hashes, ids
        )[words.codes]
        context = [np.roll(tokens, 1)]
        for distance in range(2, self.order):
            context.append(
                np.where(context[-1] == BOUNDARY, BOUNDARY, np.roll(tokens, distance))
            )
        return np.column_stack((*context, tokens)).view(np.uint64), np.repeat(
            np.arange(len(texts)), words.counts + 1
        )

    def by_shard(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the keys' distinct shard ids, the indices that stably sort keys by shard, and each shard's bounds.

        Training tokens are ordered by word and range-partitioned into equal shards. An n-gram maps to the
        range of its nearest context word, at an offset determined by the next one. Each context thus stays in
        one shard, while a frequent word is spread over as many shards as it fills. Out-of-vocabulary words
        share a single range, with each word's offset determined by its hash.
        """
        is_hash = keys[:, 0] >= MIN_WORD_HASH
        nearest_ids = np.where(is_hash, RARE, keys[:, 0]).view(np.int64)
        context_hashes = (
            extend_hash(extend_hash(keys[:, 0], keys[:, 1]), keys[:, 1])
            if keys.shape[1] > 2
            else 0
        )
        fractions = (
            np.where(is_hash, keys[:, 0], context_hashes) >> np.uint64(32)
        ).view(np.int64) / 2**32
        positions = self._starts[nearest_ids] + (
            fractions * self.counts[nearest_ids]
        ).astype(np.int64)
        shards = (positions // self.shard_tokens).astype(
            np.min_scalar_type(self._starts[-1] // self.shard_tokens)
        )
        sort_indices = np.argsort(shards, stable=True)
        bounds = find_run_bounds(shards[sort_indices])
        return shards[sort_indices[bounds[:-1]]].astype(np.int64), sort_indices, bounds


def to_lower_order(keys: np.ndarray) -> np.ndarray:
    """Drop the farthest context word from each n-gram."""
    return np.column_stack((*keys.T[:-2], keys[:, -1]))


def pack_blocks(
    keys: np.ndarray, values: np.ndarray, bounds: np.ndarray
) -> list[bytes]:
    """Serialize each run of n-grams and their integer values into a block: hash count, hashes, then ids and values.

    With many shards, runs are short. These are left uncompressed, so a block never costs much more than a row.
    """
    order = keys.shape[1]
    hash_rows, hash_columns = np.divmod(np.flatnonzero(keys >= MIN_WORD_HASH), order)
    hashes = keys[hash_rows, hash_columns].astype("<u8", copy=False)
    records = np.empty((len(keys), order + 2), "<u4")
    for i, column in enumerate(
        (*keys.T, *values.astype("<i8").view("<u4").reshape(-1, 2).T)
    ):
        records[:, i] = column
    records[hash_rows, hash_columns] = RARE
    runs = zip(
        pairwise(bounds.tolist()), pairwise(np.searchsorted(hash_rows, bounds).tolist())
    )
    return [
        (hash_end - hash_start).to_bytes(_HEADER_BYTES)
        + hashes[hash_start:hash_end].tobytes()
        + _compress(records[start:end])
        for (start, end), (hash_start, hash_end) in runs
    ]


def unpack_blocks(blocks: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize blocks into n-grams and values, concatenated in block order."""
    hashes, runs = [], []
    for block in as_list(blocks):
        hash_end = _HEADER_BYTES + 8 * int.from_bytes(block[:_HEADER_BYTES])
        hashes.append(block[_HEADER_BYTES:hash_end])
        runs.append(_decompress(block[hash_end:], 4 * (order + 2)))
    records = np.frombuffer(b"".join(runs), [("ids", "<u4", order), ("value", "<i8")])
    keys = records["ids"].astype(np.uint64)
    keys[keys == RARE] = np.frombuffer(b"".join(hashes), "<u8")
    return keys, records["value"].copy()


def _compress(records: np.ndarray) -> bytes:
    """Compress each byte plane of the records separately, since their distributions differ widely."""
    if len(records) < _COMPRESSION_THRESHOLD:
        return _UNCOMPRESSED_MARKER + records.tobytes()
    planes = records.view(np.uint8).T.copy()
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    chunks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*chunks, compressor.flush()])


def _decompress(payload: bytes, record_bytes: int) -> bytes:
    if payload.startswith(_UNCOMPRESSED_MARKER):
        return payload[1:]
    return (
        np.frombuffer(zstandard.decompress(payload), np.uint8)
        .reshape(record_bytes, -1)
        .T.copy()
        .tobytes()
    )


def group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a partition's rows by shard, in small batches. The partition must be sorted by ``shard``."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_bounds(batch["shard"].to_numpy()))
    )
    chunks = (
        run[batch_slice]
        for run in runs
        for batch_slice in slice_bounds(run["block"], _UNPACK_BATCH_BYTES)
    )
    return groupby(chunks, lambda chunk: chunk["shard"][0].as_py())


def compute_sort_keys(keys: np.ndarray) -> np.ndarray:
    """Return an integer sort key for each n-gram that preserves the lexicographic order of their codes."""
    sort_keys = np.zeros(len(keys), np.uint64)
    for codes in keys.T:
        mapping, indices = DenseCodeMapping.of(codes)
        # If another word would overflow 64 bits, replace the current prefixes with their dense ranks.
        if (int(sort_keys.max(initial=0)) + 1) * mapping.size > 2**64:
            sort_keys = np.unique(sort_keys, return_inverse=True)[1].view(np.uint64)
        sort_keys *= mapping.size
        sort_keys += indices.view(np.uint64)
    return sort_keys


def sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed counts. Counts default to 1 per row."""
    sort_keys = compute_sort_keys(keys)
    sort_indices = np.argsort(sort_keys)
    bounds = find_run_bounds(sort_keys[sort_indices])
    sums = (
        np.diff(bounds)
        if counts is None
        else np.diff(lengths_to_offsets(counts[sort_indices])[bounds])
    )
    return keys.take(sort_indices[bounds[:-1]], axis=0), sums


def prefix_bounds(keys: np.ndarray, length: int) -> np.ndarray:
    """Return the start offset of each run of n-grams sharing a ``length``-word prefix, plus the final end offset."""
    is_boundary = np.zeros(len(keys) + 1, bool)
    is_boundary[[0, -1]] = True
    for codes in keys.T[:length]:
        is_boundary[1:-1] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_boundary)
