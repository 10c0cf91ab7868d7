"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gasalloc import filesystem
from gasalloc.execution import create_scratch_folder

SLICE_BYTES = 4 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 256
_sessions_with_library: WeakSet = WeakSet()
_library_lock = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it need not be installed on them."""
    with _library_lock:
        if spark.sparkContext in _sessions_with_library:
            return
        package_dir = Path(filesystem.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = filesystem.join_path(
            create_scratch_folder(spark, "code"),
            f"{package_dir.name}-{uuid.uuid4().hex}.zip",
        )
        filesystem.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
        _sessions_with_library.add(spark.sparkContext)


def slice_bounds(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` each over a string or binary array. Values are never split."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the executors."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def add_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], dict],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of ``input_col``.

    ``compute`` returns a dict of column name to values. Only ``input_col`` is serialized to the Python
    workers; the other columns stay in the JVM.
    """
    distribute_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for bounds in slice_bounds(batch, target_bytes):
                columns = compute(batch[bounds])
                arrays = [pa.array(columns[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    result_struct = compute_udf(input_col)
    return df.withColumns({name: result_struct[name] for name in output_schema.names})
