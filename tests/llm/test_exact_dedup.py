import hashlib
import re

import pytest
from pyspark.sql.functions import length

from gasalloc.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows
from tests.tables import collect_sorted_tuples

ROWS = [
    *enumerate(
        [
            "a b",
            "a  b",
            "a\tb",
            "a \r\n b",
            " a b",
            "A b",
            "a b",
            "x" * 30_000,
            "x" * 29_999 + "y",
        ],
        1,
    ),
    *((100 + i, "the hot text") for i in range(60)),
    *make_edge_case_rows(),
]


def brute_force_dedup(rows):
    def normalise(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")

    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if normalise(other_text) == normalise(text)
        ]
        keep_id = min(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, hashlib.sha256(
            normalise(text).encode()
        ).hexdigest()


def test_duplicate_groups_match_brute_force(session):
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(session, ROWS))
    ) == sort_rows(brute_force_dedup(ROWS))


@pytest.mark.parametrize("weak_hash", [length, lambda text: length(text) * 0])
def test_hash_collisions_do_not_merge_distinct_texts(spark, weak_hash):
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, ROWS), content_hash=weak_hash)
    ) == sort_rows(brute_force_dedup(ROWS))


def test_dedup_keeps_one_full_row_per_text_even_with_identical_rows(session):
    docs = documents(session, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and deduped_df.exceptAll(docs).isEmpty()
    keep_id_by_digest = {
        digest: keep_id for _, keep_id, _, _, digest in brute_force_dedup(ROWS)
    }
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        (keep_id,) for keep_id in keep_id_by_digest.values()
    )


def test_supports_custom_column_names_and_string_ids(spark):
    docs = spark.createDataFrame(
        [("b", "same"), ("a", "same"), ("c", "other")], "url string, body string"
    )
    assert collect_sorted_tuples(
        find_exact_duplicates(docs, "url", "body"), "url", "keep_id"
    ) == [("a", "a"), ("b", "a"), ("c", "c")]


def test_empty_input_returns_empty_output(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )
