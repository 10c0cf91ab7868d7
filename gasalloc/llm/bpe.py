"""Streaming byte-level BPE encoder and decoder with constant memory usage.

The encoder consumes text in chunks and emits each token as soon as further input cannot change it.
The required lookahead is a property of the merge list (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023) and is computed from it. Token IDs are packed as little-endian
unsigned 32-bit integers, the format that training jobs read.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property
from itertools import chain, pairwise, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Regex, pre_tokenizers

from gasalloc.llm.documents import clean_text
from gasalloc.llm.tasks import add_computed_columns
from gasalloc.llm.words import as_list

DEFAULT_CHUNK_SIZE = 8192

_MAX_CACHED_PIECES = 2**18
_MAX_CACHED_PIECE_LENGTH = 64
_NO_MERGE = 2**30 - 1
_SLICE_BYTES = 1024 * 1024
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

# Bytes that a byte-level vocabulary maps to their own code point; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Splits text into pieces (letters, contractions, digits, symbols, whitespace). Merges never cross piece boundaries.
_PRETOKENIZER_TEMPLATE = (
    " ?[{L}]+|'(?:s|t|re|ve|m|ll|d)| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}+", "N": r"\p{N}+", "S": r"\s+"}


def compute_max_lookahead(
    merges: Iterable[tuple[int, int, int]], token_bytes: Sequence[bytes]
) -> int:
    """Return the maximum number of trailing bytes whose tokens can change when more input arrives.

    The unstable suffix grows one token to the left whenever a merge joins a stable token with the first
    unstable one. Merges apply in order, so a single pass finds the longest such chain. ``suffix_lengths``
    holds, for each token, the length of the longest unstable suffix that can start with it.
    """
    suffix_lengths = [0] * len(token_bytes)
    for left, right, merged in merges:
        suffix_lengths[left] = suffix_lengths[merged] = max(
            suffix_lengths[left], len(token_bytes[left]) + suffix_lengths[right]
        )
    return max(suffix_lengths)


@cache
def _compile_pretokenizer(beyond_basic_plane: bool) -> re.Pattern:
    """Compile the pre-tokenizer regex.

    Character classes come from the tokenizers library because Python uses a different Unicode version.
    Classes within the Basic Multilingual Plane (BMP) compile to bitmaps, so BMP-only text splits several times faster.
    """
    characters = "".join(
        map(
            chr,
            chain(
                range(0xD800),
                range(0xE000, 0x110000 if beyond_basic_plane else 0x10000),
            ),
        )
    )
    char_classes = {}
    for name, pattern in _CHARACTER_CLASSES.items():
        runs = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(characters)
        char_classes[name] = "".join(
            f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs
        )
    return re.compile(_PRETOKENIZER_TEMPLATE.format(**char_classes))


@dataclass(frozen=True)
class MergeList:
    """A byte-level BPE vocabulary: the bytes of each token ID and the ordered (left, right, merged) merge rules."""

    spellings: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]

    def __post_init__(self) -> None:
        known_ids = set(self.byte_ids)
        for left, right, merged in self.merges:
            if left not in known_ids or right not in known_ids or merged in known_ids:
                raise ValueError(
                    "no lookahead is known unless each merge makes a new token from earlier ones"
                )
            known_ids.add(merged)
        if any(inner in outer for inner, outer in permutations(self.special, 2)):
            raise ValueError("a special token must not be part of another")

    @classmethod
    def from_file(cls, path: str) -> MergeList:
        """Load a Hugging Face tokenizers JSON file. The file only needs to exist on the driver."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (
                model.get("type"),
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True)
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        unicode_to_byte = {
            0x100 + position: byte for position, byte in enumerate(non_printable_bytes)
        }
        vocab = model["vocab"]
        special = {token["content"]: token["id"] for token in added_tokens}
        id_to_bytes = {
            vocab[token]: token.translate(unicode_to_byte).encode("latin-1")
            for token in vocab
            if token not in special
        }
        id_to_bytes |= {token_id: token.encode() for token, token_id in special.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            merges,
            special,
        )

    @cached_property
    def lookahead(self) -> int:
        return compute_max_lookahead(self.merges, self.spellings)

    @cached_property
    def window(self) -> int:
        """The maximum number of bytes merged at once, large enough that the first token is always stable."""
        return self.lookahead + max(map(len, self.spellings))

    @cached_property
    def byte_ids(self) -> list[int]:
        byte_to_id = {
            token[0]: token_id
            for token_id, token in enumerate(self.spellings)
            if len(token) == 1
        }
        return [byte_to_id[byte] for byte in range(256)]

    @cached_property
    def special_pattern(self) -> re.Pattern:
        return re.compile(
            f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True))) or '(?!)'})"
        )

    @cached_property
    def remembered(self) -> _PieceCache:
        return _PieceCache(self)

    @cached_property
    def _ranks(self) -> list[dict[int, int]]:
        """Merge ranks, indexed by left token ID and then right token ID."""
        ranks: list[dict[int, int]] = [{} for _ in self.spellings]
        for rank, (left, right, _) in enumerate(self.merges):
            ranks[left][right] = rank
        return ranks

    @cached_property
    def _spelling_column(self) -> pa.Array:
        return pa.array([*self.spellings, b""], pa.binary())

    def merge(self, data: bytes) -> list[int]:
        """Encode bytes as token IDs by applying the lowest-rank merge, leftmost first, until none applies."""
        merge_ranks, byte_ids = self._ranks, self.byte_ids
        ids = [byte_ids[byte] for byte in data]
        ranks = [
            merge_ranks[left].get(right, _NO_MERGE) for left, right in pairwise(ids)
        ]
        while ranks and (rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(rank)
            ids[index] = merged = self.merges[rank][2]
            del ids[index + 1], ranks[index]
            if index:
                ranks[index - 1] = merge_ranks[ids[index - 1]].get(merged, _NO_MERGE)
            if index < len(ranks):
                ranks[index] = merge_ranks[merged].get(ids[index + 1], _NO_MERGE)
        return ids

    def advance(self, data: bytes) -> tuple[list[int], bytes]:
        """Encode an incomplete piece with a sliding window; return the stable token IDs and the remaining bytes."""
        stable_ids, start = [], 0
        while len(data) - start >= self.window:
            limit = start + self.window - self.lookahead
            for token_id in self.merge(data[start : start + self.window]):
                if start + len(self.spellings[token_id]) > limit:
                    break
                stable_ids.append(token_id)
                start += len(self.spellings[token_id])
        return stable_ids, data[start:]

    def finish(self, data: bytes) -> bytes:
        """Encode a complete piece as packed token IDs."""
        stable_ids, remainder = self.advance(data)
        return _pack_ids(stable_ids + self.merge(remainder))

    def spell(self, packed_ids: bytes) -> bytes:
        """Decode packed token IDs to bytes, skipping out-of-vocabulary IDs."""
        ids = np.minimum(np.frombuffer(packed_ids, "<u4"), len(self.spellings))
        token_bytes = self._spelling_column.take(ids)
        return token_bytes.buffers()[2][: token_bytes.total_values_length].to_pybytes()


class _PieceCache(dict):
    """Cache of packed token IDs for short pieces. When full, it resets and keeps the previous generation as a fallback."""

    def __init__(self, merges: MergeList) -> None:
        super().__init__()
        self._merges = merges
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > _MAX_CACHED_PIECE_LENGTH:
            return self._merges.finish(piece.encode())
        packed_ids = self._older.get(piece) or self._merges.finish(piece.encode())
        if len(self) >= _MAX_CACHED_PIECES:
            self._older = self.copy()
            self.clear()
        self[piece] = packed_ids
        return packed_ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class StreamEncoder:
    """Incrementally encode text as packed token IDs. The output is independent of chunk boundaries.

    Between chunks it buffers a possible special token prefix, the last characters of the incomplete
    piece, and the bytes of that piece whose tokens are not yet stable.
    """

    def __init__(self, merges: MergeList) -> None:
        self._merges = merges
        self._margin = max(map(len, merges.special), default=1) - 1
        self._unscanned = self._open = ""
        self._doubtful = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes."""
        return len(self._unscanned) + len(self._open) + len(self._doubtful)

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Consume a chunk and return the newly stable token IDs. A ``final`` chunk flushes and resets the encoder."""
        *segments, remainder = self._merges.special_pattern.split(
            self._unscanned + chunk
        )
        packed_ids = []
        for ordinary_text, special_token in zip(segments[::2], segments[1::2]):
            packed_ids += [
                self._feed_ordinary(ordinary_text, True),
                _pack_ids([self._merges.special[special_token]]),
            ]
        split_index = len(remainder) if final else max(len(remainder) - self._margin, 0)
        self._unscanned = remainder[split_index:]
        return b"".join(
            [*packed_ids, self._feed_ordinary(remainder[:split_index], final)]
        )

    def _feed_ordinary(self, text: str, final: bool) -> bytes:
        text, self._open = self._open + text, ""
        pieces = _compile_pretokenizer(
            not text.isascii() and bool(_NON_BMP_PATTERN.search(text))
        ).findall(text)
        last_piece = pieces.pop() if pieces and not final else ""
        if last_piece in ("r", "v", "l") and pieces[-1:] == ["'"]:
            last_piece = pieces.pop() + last_piece
        packed_ids = []
        if pieces and self._doubtful:
            packed_ids.append(
                self._merges.finish(self._doubtful + pieces.pop(0).encode())
            )
            self._doubtful = b""
        packed_ids.extend(map(self._merges.remembered.__getitem__, pieces))
        if len(last_piece) > 3:
            # The piece is a run of one character class, so its last two characters are enough to resume matching.
            stable_ids, self._doubtful = self._merges.advance(
                self._doubtful + last_piece[:-2].encode()
            )
            packed_ids.append(_pack_ids(stable_ids))
            last_piece = last_piece[-2:]
        self._open = last_piece
        return b"".join(packed_ids)


class StreamDecoder:
    """Incrementally decode packed token IDs to text, buffering any partial ID or partial character.

    Invalid UTF-8 is replaced with U+FFFD. Unknown and truncated IDs are skipped.
    """

    def __init__(self, merges: MergeList) -> None:
        self._merges = merges
        self._partial_id = self._partial_character = b""

    def feed(self, chunk: bytes, final: bool = False) -> str:
        packed_ids = self._partial_id + chunk
        aligned_length = len(packed_ids) - len(packed_ids) % 4
        data = self._partial_character + self._merges.spell(packed_ids[:aligned_length])
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._partial_id, self._partial_character = (
            b"" if final else packed_ids[aligned_length:]
        ), data[consumed:]
        return text


def _feed_in_chunks(
    transducer: StreamEncoder | StreamDecoder, data: str | bytes, chunk: int
) -> list:
    starts = range(0, max(len(data), 1), chunk)
    return [
        transducer.feed(data[start : start + chunk], final=start == starts[-1])
        for start in starts
    ]


def _encode_texts(merges: MergeList, texts: pa.Array, chunk: int) -> list[bytes]:
    encoder = StreamEncoder(merges)
    return [b"".join(_feed_in_chunks(encoder, text, chunk)) for text in as_list(texts)]


def _decode_ids(merges: MergeList, sequences: list[bytes], chunk: int) -> list[str]:
    decoder = StreamDecoder(merges)
    return [
        "".join(_feed_in_chunks(decoder, packed_ids, 4 * chunk))
        for packed_ids in sequences
    ]


def _apply_transducer(
    df: DataFrame,
    merges: MergeList,
    input_column: Column,
    batch_fn: Callable[[MergeList, pa.Array], dict],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` with a broadcast merge list, so each worker reuses it and its piece cache across tasks."""
    broadcast_merges = df.sparkSession.sparkContext.broadcast(replace(merges))
    return add_computed_columns(
        df,
        input_column,
        lambda batch: batch_fn(broadcast_merges.value, batch),
        schema,
        _SLICE_BYTES,
    )


def encode(
    docs: DataFrame,
    merges: MergeList,
    text_column: str = "text",
    chunk: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Add ``token_ids``, the packed token IDs of the full text, encoded ``chunk`` characters at a time.

    Special tokens in the text map to their IDs, and no extra tokens are inserted. Null or empty text yields
    no IDs. Runtime is linear in text length, even without whitespace. Rows are encoded independently, so
    duplicates are preserved and empty input produces empty output.
    """

    def encode_batch(worker_merges: MergeList, texts: pa.Array) -> dict:
        return {"token_ids": _encode_texts(worker_merges, texts, chunk)}

    return _apply_transducer(
        docs, merges, clean_text(text_column), encode_batch, "token_ids binary"
    )


def decode(
    df: DataFrame,
    merges: MergeList,
    ids_column: str = "token_ids",
    chunk: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Decode packed token IDs into a ``decoded`` column, keeping special tokens. Null or empty IDs yield an empty string."""

    def decode_batch(worker_merges: MergeList, sequences: pa.Array) -> dict:
        return {"decoded": _decode_ids(worker_merges, as_list(sequences), chunk)}

    return _apply_transducer(
        df, merges, coalesce(ids_column, lit(b"")), decode_batch, "decoded string"
    )


def round_trip(
    docs: DataFrame,
    merges: MergeList,
    text_column: str = "text",
    chunk: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Apply :func:`encode` followed by :func:`decode`, using one Python process per task instead of two."""

    def round_trip_batch(worker_merges: MergeList, texts: pa.Array) -> dict:
        sequences = _encode_texts(worker_merges, texts, chunk)
        return {
            "token_ids": sequences,
            "decoded": _decode_ids(worker_merges, sequences, chunk),
        }

    return _apply_transducer(
        docs,
        merges,
        clean_text(text_column),
        round_trip_batch,
        "token_ids binary, decoded string",
    )
