"""Compare a job's result with that of its reference SQL query, as multisets of rows."""

from __future__ import annotations

from importlib import import_module
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gasalloc.plans.catalog import JOBS
from gasalloc.sources.inputs import TABLE_NAMES

# A job's reference query, if any, is the constant named after it in the sibling ``_sql`` module.
REFERENCE_QUERIES = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}

# Columns that jobs round to three decimals. A sum on a rounding boundary may round either way.
_LITRE_PRECISION_COLUMNS = {
    "adjustment",
    "excess_smc",
    "long_smc",
    "registry_part",
    "revision",
    "short_smc",
    "weather_effect",
    "weather_part",
}


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in an in-process DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_NAMES.values():
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(query))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so that floating-point error cannot reorder the rows."""
    non_floats = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    sort_keys = pa.table(
        non_floats
        | {name: table[name] for name in table.column_names if name not in non_floats}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, allowing for floating-point error from summation order."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, left, right in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"the nulls in {name} differ"
            tolerance = 1.001e-3 if name in _LITRE_PRECISION_COLUMNS else 1.001e-9
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                err_msg=name,
            )
        elif not left.equals(right):
            actual_value, expected_value = next(
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{name} differs: {actual_value!r} instead of {expected_value!r}"
            )
