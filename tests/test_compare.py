"""Test that assert_same_rows detects data and schema mismatches, since most other tests rely on it."""

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows

ROWS = pa.table({"code": ["a", "a", None], "smc": [1.0, 2.0, None]})


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows(
        pa.table({"code": [None, "a", "a"], "smc": [None, 2.0 + 1e-13, 1.0]}), ROWS
    )


@pytest.mark.parametrize(
    "other",
    [
        {"code": ["a", "b", None], "smc": [1.0, 2.0, None]},
        {"code": ["a", "a", None], "smc": [1.0, 2.000001, None]},
        {"code": ["a", "a", None], "smc": [1.0, 2.0, float("nan")]},
        {"code": ["a", "a", None], "smc": [1, 2, None]},
        {"code": ["a", "a"], "smc": [1.0, 2.0]},
        {"smc": [1.0, 2.0, None], "code": ["a", "a", None]},
    ],
)
def test_fails_on_data_or_schema_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(other), ROWS)
