"""Helpers for building small synthetic test corpora, including deliberate edge cases."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ["ka", "lo", "mi", "ren", "tas", "vu", "ne", "dor", "pi", "sel", "an", "ot"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\n",
    "no break space\x1cseparator\x85next\x00nul",
    "ÉCOLE İstanbul ǅ 漢字 \U0001d11e\U0001f600 ￿",
    "1234 ### ...",
    "x" * 30_000,
]

# Intermediate column names used by the operators, which could collide with input columns.
CLASHING_NAMES = (
    "key keeper hash score predicted kept size label count rows copies document node group part band lot id "
    "target weight content payload response token_ids decoded salt pieces key_hash"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus columns that test for name collisions."""
    df = spark.createDataFrame(
        rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )
    clashing_columns = [
        name for name in [*CLASHING_NAMES, "dotted.name"] if name not in df.columns
    ]
    return df.select("*", *(lit("mine").alias(name) for name in clashing_columns))


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows for the edge-case texts, followed by a duplicate row, a duplicate ID and two null IDs."""
    duplicates = [
        (first_id - 1, "said twice over"),
        (first_id - 1, "said twice over"),
        (first_id - 1, "not the same"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *duplicates,
        (None, "nameless text"),
        (None, "one"),
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
