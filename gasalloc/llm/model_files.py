"""Persist a size-bounded model in a single file, so it can be trained once and reused by later applications.

The file is a NumPy archive of plain arrays. It contains no pickled objects, so loading it never executes code.
"""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from gasalloc import filesystem


def save_arrays(spark: SparkSession, path: str, kind: str, **arrays: ArrayLike) -> None:
    """Save a model of the given ``kind`` to any Spark-accessible path. Raise ``FileExistsError`` if the path exists."""
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    buffer = io.BytesIO()
    np.savez_compressed(buffer, kind=kind, **arrays)
    filesystem.write_bytes(spark, path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Load the arrays written by :func:`save_arrays`, checking that the model is of the expected ``kind``."""
    with np.load(
        io.BytesIO(filesystem.read_bytes(spark, path)), allow_pickle=False
    ) as archive:
        arrays = dict(archive)
    if str(arrays.pop("kind", None)) != kind:
        raise ValueError(f"{path} holds no {kind}")
    return arrays
