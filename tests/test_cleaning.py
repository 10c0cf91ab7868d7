"""Test the cleaning rules against Python reference implementations, using deliberately corrupted strings."""

import random
import re
from datetime import date

from gasalloc.functions import cleaning, days
from tests.hostile import EDGE_CASE_STRINGS, INVALID_DATES, MISSING_VALUES
from tests.tables import collect_sorted_tuples


def generate_corrupted_strings(seeds, count=4000):
    rng = random.Random(3)
    for _ in range(count):
        chars = list(rng.choice(seeds))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(
                [*"0001239--+. T\n\t\x7f٣é", ""]
            )
        yield "".join(chars)


def reference_parse_day(text):
    digits = (text or "").replace("-", "")
    try:
        return date.fromisoformat(digits) if re.fullmatch("[0-9]{8}", digits) else None
    except ValueError:
        return None


def reference_pad_identifier(text, width):
    text = "0" if text in MISSING_VALUES else text
    match = re.fullmatch(r"([0-9]+)(\.0)?", text)
    return str(int(match[1])).zfill(width) if match else text


def evaluate(spark, texts, *columns):
    return (
        spark.createDataFrame([(text,) for text in texts], "raw string")
        .select("raw", *columns)
        .collect()
    )


def test_date_parsing_is_strict_and_scan_filters_keep_all_matching_dates(spark):
    bound = date(2024, 2, 29)
    seeds = ["20240229", "2024-02-29", "20230301", "99991231", "00010101", "15821010"]
    candidate_dates = [
        f"{year:04d}{month_day:04d}"
        for year in (0, 4, 1900, 2000, 2023)
        for month_day in range(1400)
    ]
    rows = [
        (text, text)
        for text in (
            *MISSING_VALUES,
            *INVALID_DATES,
            *candidate_dates,
            *generate_corrupted_strings(seeds),
        )
    ]
    parsed_df = cleaning.parse_date_columns(
        spark.createDataFrame(rows, "raw string, day string"), "day"
    )
    filters = (
        cleaning.may_be_on_or_after("raw", bound),
        cleaning.may_be_on_or_before("raw", bound),
    )
    for text, day, may_be_after, may_be_before in parsed_df.select(
        "*", *filters
    ).collect():
        assert day == reference_parse_day(text), text
        assert day is None or (
            (may_be_after or day < bound) and (may_be_before or day > bound)
        ), text


def test_identifiers_are_padded_without_truncation(spark):
    texts = [
        *MISSING_VALUES,
        *EDGE_CASE_STRINGS,
        *generate_corrupted_strings(
            ["1", "123.0", "00000000011", "123456789.0", "0" * 12, "9" * 45]
        ),
    ]
    for text, padded in evaluate(spark, texts, cleaning.pad_identifier("raw", 11)):
        assert padded == reference_pad_identifier(text, 11), text


def test_only_exact_missing_value_tokens_become_null(spark):
    texts = [*MISSING_VALUES, *EDGE_CASE_STRINGS, " ", "na", "NA ", "None", "ZNA", "5"]
    for text, code, zone in evaluate(
        spark, texts, cleaning.code_as_text("raw"), cleaning.normalise_zone_code("raw")
    ):
        assert (code, zone) == (
            (None, None) if text in MISSING_VALUES else (text, text[-2:])
        )


def test_non_numeric_measures_become_null(spark):
    rows = evaluate(
        spark, [*MISSING_VALUES, "1.250,5", "-1e2"], cleaning.measure("raw")
    )
    assert [value for _, value in rows] == [None] * (len(MISSING_VALUES) + 1) + [-100.0]


def test_day_masks_encode_every_date_range_in_month(spark):
    date_ranges = [
        (date(2024, 1, first), date(2024, 1, last))
        for last in range(1, 32)
        for first in range(1, last + 1)
    ]
    masks_df = spark.createDataFrame(date_ranges, "first date, last date").withColumns(
        {"mask": days.day_mask("first", "last"), "month": days.month_label("first")}
    )
    assert collect_sorted_tuples(
        masks_df.select(days.first_day_in("mask"), days.last_day_in("mask"))
    ) == sorted(date_ranges)
    assert masks_df.where("bit_count(mask) != datediff(last, first) + 1").isEmpty()
