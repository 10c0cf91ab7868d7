import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gasalloc.llm import bpe, jobs
from tests.llm.corpus import documents, make_edge_case_rows

FRAGMENTS = [
    *"'slrev 1!-\n\t\x1c\x85é漢\U0001f600՘\U00011de0",
    "ll",
    "the",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "|>",
]
property_test_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def merges():
    return jobs.load_byte_bpe()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(jobs.resolve_tokenizer_path("byte_bpe_50k.json"))


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def feed_in_chunks(codec, data, chunk_size):
    outputs = [
        codec.feed(data[start : start + chunk_size])
        for start in range(0, len(data), chunk_size)
    ]
    return [*outputs, codec.feed(data[:0], final=True)]


@property_test_settings
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    ),
    chunk=st.integers(1, 20),
)
def test_encoding_matches_reference_tokenizer_for_any_chunk_size(
    merges, library, text, chunk
):
    packed = b"".join(feed_in_chunks(bpe.StreamEncoder(merges), text, chunk))
    assert (
        unpack_token_ids(packed) == library.encode(text, add_special_tokens=False).ids
    )
    assert "".join(feed_in_chunks(bpe.StreamDecoder(merges), packed, chunk)) == text


@property_test_settings
@given(
    ids=st.lists(st.integers(94, 255) | st.integers(0, 50_300)), chunk=st.integers(1, 9)
)
def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    merges, library, ids, chunk
):
    decoded = "".join(
        feed_in_chunks(bpe.StreamDecoder(merges), np.array(ids, "<u4").tobytes(), chunk)
    )
    assert decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize(
    "alphabet", ["a", "abcdehnrst", "-=", " ", " \n", "0123", "ÃÂ", "漢字", "'"]
)
def test_long_pretoken_is_streamed_in_constant_memory(merges, library, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=6000)) + "s end"
    encoder, packed = bpe.StreamEncoder(merges), b""
    for start in range(0, len(text), 37):
        packed += encoder.feed(text[start : start + 37])
        assert encoder.held <= merges.window + 16
    assert (
        unpack_token_ids(packed + encoder.feed("", final=True))
        == library.encode(text, add_special_tokens=False).ids
    )


def make_merge_list(*pairs):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *(left + right for left, right in pairs),
    ]
    ids = {token: token_id for token_id, token in enumerate(tokens)}
    return bpe.MergeList(
        tokens,
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
        {},
    )


def test_lookahead_spans_longest_merge_chain():
    chain = make_merge_list((b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b"))
    assert chain.lookahead == 4 and chain.merge(b"abcd")[0] != chain.merge(b"abcde")[0]
    assert (
        make_merge_list(
            (b"a", b"b"), (b"b", b"c"), (b"c", b"d"), (b"d", b"e")
        ).lookahead
        == 1
    )


@pytest.mark.parametrize("seed", range(25))
def test_appending_input_preserves_tokens_outside_lookahead(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    pairs = []
    while len(pairs) < 7:
        left, right = rng.choices(tokens[:6], k=2)
        if left + right not in tokens:
            pairs.append((left, right))
            tokens.append(left + right)
    merges = make_merge_list(*pairs)
    for _ in range(30):
        data = bytes(rng.choices(b"abc", k=40))
        for prefix_length in range(len(data)):
            prefix_tokens = merges.merge(data[:prefix_length])
            end_offsets = itertools.accumulate(
                len(merges.spellings[token]) for token in prefix_tokens
            )
            n_stable = sum(
                end <= prefix_length - merges.lookahead for end in end_offsets
            )
            assert merges.merge(data)[:n_stable] == prefix_tokens[:n_stable]


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.MergeList.from_file(jobs.resolve_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="lookahead"):
        make_merge_list((b"ab", b"c"), (b"a", b"b"))


def test_edge_case_rows_round_trip_on_spark(spark, merges, library):
    rows = bpe.decode(
        bpe.encode(documents(spark, make_edge_case_rows()), merges, chunk=100),
        merges,
        chunk=3,
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (
            unpack_token_ids(row.token_ids)
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.decoded, row.key) == (row.text or "", "mine")


def test_handles_invalid_utf8_null_token_ids_and_empty_input(spark, merges):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text, binary(NULL) AS nothing")
    assert bpe.decode(bpe.encode(invalid_df, merges), merges).first().decoded == "a�b"
    assert bpe.decode(invalid_df, merges, "nothing").first().decoded == ""
    assert bpe.decode(bpe.encode(documents(spark, []), merges), merges).collect() == []
