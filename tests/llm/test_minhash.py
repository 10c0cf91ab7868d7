import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from gasalloc.execution import pin
from gasalloc.llm.linking import find_spanning_edges, split_by_prefix_filter
from gasalloc.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.tables import collect_sorted_tuples


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def corpus():
    """Build rows with borderline and chained near-duplicates, a shared passage, and pairs at and just below Jaccard 0.8."""
    rng = random.Random(7)
    base_words = generate_text(rng, 120).split()
    passage = generate_text(rng, 60)
    texts = [
        " ".join(
            generate_text(rng, 1) if rng.random() < mutation_rate else word
            for word in base_words
        )
        for mutation_rate in [0.01, 0.03, 0.05, 0.08] * 20
    ]
    texts += [make_numbered_words(start, start + 100) for start in range(0, 120, 8)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 20))}" for _ in range(30)]
    texts += [
        make_numbered_words(1000, 1101),
        make_numbered_words(1000, 1081).upper(),
        make_numbered_words(2000, 2101),
        make_numbered_words(2000, 2080),
    ]
    texts += ["a b a b a", "b a b", "a\nb"] + [texts[0]] * 20
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def brute_force_clusters(rows, width):
    """Return each row's ID, distinct shingle count and the row indices in its connected component."""
    shingle_sets = []
    for words in (split_lowercase_words(text) for _, text in rows):
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width, 0) + bool(words))
            }
        )
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return [
        (doc_id, len(shingles), frozenset(members))
        for (doc_id, _), shingles, members in zip(rows, shingle_sets, components)
    ]


def smallest_id(rows, members):
    return min(
        (rows[member][0] for member in members if rows[member][0] is not None),
        default=None,
    )


@pytest.mark.parametrize(
    ("is_huge", "minhash"),
    [
        (False, MinHash(2)),
        (True, MinHash(2, block_members=12, block_shingles=1000)),
        (False, MinHash(5, bits=1)),
    ],
)
def test_components_match_brute_force(spark, huge, is_huge, minhash):
    rows = corpus()
    expected = sort_rows(
        (
            doc_id,
            n_shingles,
            smallest_id(rows, members),
            doc_id == smallest_id(rows, members),
        )
        for doc_id, n_shingles, members in brute_force_clusters(
            rows, minhash.shingle_words
        )
    )
    assert (
        collect_sorted_tuples(
            find_near_duplicates(documents(huge if is_huge else spark, rows), minhash)
        )
        == expected
    )


def test_dedup_keeps_one_full_row_per_component(spark):
    rows = corpus()
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    components = {members for *_, members in brute_force_clusters(rows, 5)}
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        (smallest_id(rows, members),) for members in components
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_jaccard_estimates_are_corrected_for_chance_collisions(bits, shared):
    minhash = MinHash(1, bits=bits)
    starts = range(0, 40_000, 1000)
    texts = [
        make_numbered_words(start + shift, start + shift + 200)
        for start in starts
        for shift in (0, 200 - shared)
    ]
    signatures = np.array(
        [
            np.frombuffer(packed, "<u8")
            for packed in minhash.sign(pa.array(texts))["signature"]
        ]
    )
    assert signatures[0].nbytes == -(-160 * bits // 64) * 8
    estimates = minhash.estimate(signatures[::2], signatures[1::2])
    assert estimates.mean() == pytest.approx(shared / (400 - shared), abs=0.04)


def test_pairs_at_threshold_share_lsh_band_and_pass_signature_filter():
    minhash = MinHash(1)
    texts = [
        make_numbered_words(start, start + size)
        for start in range(0, 50_000, 10)
        for size in (5, 4)
    ]
    sketches = minhash.sign(pa.array(texts))
    band_keys = np.array(sketches["band_keys"].to_pylist())
    signatures = np.array(
        [np.frombuffer(packed, "<u8") for packed in sketches["signature"]]
    )
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()
    assert (
        minhash.estimate(signatures[::2], signatures[1::2]) >= minhash.lowest_estimate
    ).all()


def test_large_similar_group_yields_about_one_edge_per_member(spark):
    members_df = spark.range(5000).selectExpr(
        "0L AS group", "binary(string(id)) AS node"
    )
    groups_df = pin(spark.sql("SELECT 0L AS group, 5000L AS size, 20L AS blocks"))
    edges_df = find_spanning_edges(
        members_df, groups_df, lambda rows: lambda row, candidates: candidates >= 0
    )
    assert 4999 == edges_df.distinct().count() <= edges_df.count() < 5500


def test_prefix_filter_prunes_sets_sharing_only_boilerplate(spark):
    boilerplate = list(range(-85, 0))
    rows = [
        (b"%d" % i, [*boilerplate, *range(100 * i, 100 * i + 15)]) for i in range(500)
    ]
    rows += [(b"copy", [*boilerplate, *range(700, 714)])]
    df = spark.createDataFrame(rows, "node binary, items array<long>")
    components = (
        split_by_prefix_filter(df, Fraction(4, 5)).join(df, "node").groupBy("component")
    )
    assert collect_sorted_tuples(
        components.agg(expr("sort_array(collect_list(string(node))) AS nodes")), "nodes"
    ) == [(["7", "copy"],)]


def test_prefix_filter_keeps_similar_pairs_in_same_component(spark):
    rng = random.Random(3)
    sets = [
        {100 * (i // 3) + item for item in rng.sample(range(10), rng.randint(7, 10))}
        for i in range(600)
    ]
    rows = [(b"n%d" % i, list(items)) for i, items in enumerate(sets)]
    df = spark.createDataFrame(rows, "node binary, items array<long>")
    component_by_node = dict(
        collect_sorted_tuples(
            split_by_prefix_filter(df, Fraction(4, 5)),
            "string(node)",
            "string(component)",
        )
    )
    pairs = combinations(range(len(sets)), 2)
    similar = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert len(similar) > 100 and all(
        component_by_node[f"n{a}"] == component_by_node[f"n{b}"] for a, b in similar
    )


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
