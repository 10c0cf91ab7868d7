"""Direct file I/O from Spark tasks, on storage shared by all executors."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from gasalloc import filesystem


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return an output folder's fully qualified path. A non-empty folder raises an error and is never cleared."""
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return filesystem.qualify_path(spark, folder)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, path = _resolve_filesystem(uri)
    return arrow_fs.open_input_file(path)


def map_file(uri: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped if it is on locally mounted storage and downloaded otherwise."""
    arrow_fs, path = _resolve_filesystem(uri)
    with (
        pa.memory_map(path)
        if isinstance(arrow_fs, fs.LocalFileSystem)
        else arrow_fs.open_input_file(path)
    ) as file:
        return file.read_buffer()


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never expose partial output."""
    arrow_fs, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    arrow_fs.create_dir(parent_dir)
    file = arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    )
    try:
        with file:
            yield file
    except Exception:
        # Only this call knows the temporary path, so it must clean up the file itself.
        arrow_fs.delete_file(temp_path)
        raise
    arrow_fs.move(temp_path, path)
