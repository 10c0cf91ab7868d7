import math
import random
from collections import Counter
from itertools import accumulate

import pytest

from gasalloc.llm.mixing import Mixture, mix_corpus, plan_mix
from tests.llm.corpus import documents, make_edge_case_rows, split_words
from tests.tables import collect_sorted_tuples

MIXTURE = Mixture((5, 2, 1))


def corpus():
    rng = random.Random(1)
    sources = ["hot"] * 300 + ["B", "a", "\U0001d11e", "￮", None] * 25 + ["tiny"]
    rows = [
        (doc_id, "w " * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        (900, None, "wordless"),
        *((*row, "a") for row in make_edge_case_rows()),
    ]


def compute_reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, capped = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in names if name not in capped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in names
            if name not in capped and weights[name] * scale > 3 * sizes[name]
        }
        if not newly_capped:
            return {name: capped.get(name, weights[name] * scale) for name in names}
        capped |= newly_capped


def test_each_source_is_within_one_document_of_target_size(session):
    rows, sizes = corpus(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    plan = plan_mix(documents(session, rows, "source string"), MIXTURE).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in compute_reference_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        rate = target / max(sizes[source], 1)
        assert all(
            row.copies in ((math.floor(rate), math.ceil(rate)) if row.size else (0,))
            for row in source_rows
        )


def test_cumulative_copies_track_sampling_rate_across_partitions(huge):
    rows = [(size, "w " * size, "only") for size in range(1, 201)]
    plan_df = plan_mix(documents(huge, rows, "source string"), Mixture([1], share=0.37))
    cumulative_copies = accumulate(
        copies for _, copies in collect_sorted_tuples(plan_df, "size", "copies")
    )
    assert all(
        abs(total - 0.37 * n_docs) < 1
        for n_docs, total in enumerate(cumulative_copies, 1)
    )


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, huge):
    baseline = collect_sorted_tuples(
        plan_mix(documents(spark, corpus(), "source string"), MIXTURE)
    )
    assert (
        collect_sorted_tuples(
            plan_mix(
                documents(huge, corpus()[::-1], "source string").repartition(5), MIXTURE
            )
        )
        == baseline
    )
    assert (
        collect_sorted_tuples(
            plan_mix(
                documents(spark, corpus(), "source string"), Mixture((5, 2, 1), seed=1)
            )
        )
        != baseline
    )


def test_mix_replicates_full_rows_according_to_plan(spark):
    docs = documents(spark, corpus(), "source string")
    mixed_df = mix_corpus(docs, MIXTURE)
    planned_copies = Counter()
    for row in plan_mix(docs, MIXTURE).collect():
        planned_copies[row.doc_id, row.size] += row.copies
    assert mixed_df.columns == docs.columns
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_df.collect())
        == planned_copies
    )


def test_named_weights_exclude_unlisted_sources_and_respect_max_repeats(spark):
    rows = [(1, "a b", "x"), (2, "c d", None), (3, "w " * 96, "unlisted")]
    plan_df = plan_mix(
        documents(spark, rows, "source string"),
        Mixture({"x": 1, None: 9}, max_repeats=2),
    )
    assert collect_sorted_tuples(plan_df, "doc_id", "target", "copies") == [
        (1, 4.0, 2),
        (2, 4.0, 2),
        (3, 0.0, 0),
    ]


def test_empty_input_returns_empty_output(spark):
    assert mix_corpus(documents(spark, [], "source string"), MIXTURE).isEmpty()


@pytest.mark.parametrize("weights", [[], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Mixture(weights)
