"""Parquet tables that batch merges and streaming jobs can update safely.

A table is a sequence of numbered folders. A folder becomes visible only once its commit marker
exists and is immutable from then on, so a job that fails part-way leaves the previous state
readable and retrying a committed write is a no-op. Concurrent writers are not supported.

Old folders may still hold live data, so never expire folders by age. :func:`list_superseded_folders`
lists those that are safe to delete; reading a table that is missing any other folder raises an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gasalloc import filesystem
from gasalloc.filesystem import join_path
from gasalloc.operators.segments import union_segments

_COMMIT_MARKER = "_COMMITTED"
_FOLDER_NUMBER_WIDTH = 10
_BASE, _CHANGES = "base", "changes"


class CorruptTableError(ValueError):
    """Raised when a folder required to read a table is missing."""


def record_or_validate_settings(
    spark: SparkSession, folder: str, settings: str
) -> None:
    """Record the settings of a folder's tables on first use, and raise if later settings differ."""
    path = join_path(folder, "_settings.txt")
    recorded = (
        filesystem.read_text(spark, path) if filesystem.exists(spark, path) else ""
    )
    if not recorded:
        filesystem.write_text(spark, path, settings)
    elif recorded != settings:
        raise ValueError(
            f"{folder} was built for {recorded}, not for {settings}; use a new folder"
        )


class _NumberedFolders:
    kind: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._schema = None

    def _folder(self, commit_id: int) -> str:
        return join_path(self.path, str(commit_id).zfill(_FOLDER_NUMBER_WIDTH))

    def is_committed(self, commit_id: int) -> bool:
        return filesystem.exists(
            self.spark, join_path(self._folder(commit_id), _COMMIT_MARKER)
        )

    def holds_own_kind(self, commit_id: int) -> bool:
        """Return whether the commit marker matches this table's ``kind``."""
        return (
            filesystem.read_text(
                self.spark, join_path(self._folder(commit_id), _COMMIT_MARKER)
            )
            == self.kind
        )

    def numbers(self) -> list[int]:
        """Return the commit ids in order. With a single writer, only the latest folder can be uncommitted."""
        ids = [
            int(name)
            for name in filesystem.list_names(
                self.spark, self.path, "[0-9]" * _FOLDER_NUMBER_WIDTH
            )
        ]
        return ids[:-1] if ids and not self.is_committed(ids[-1]) else ids

    def commit(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Write ``df`` as the next commit, or as ``commit_id`` unless that is already committed."""
        if commit_id is None:
            commit_id = max(self.numbers(), default=-1) + 1
        elif self.is_committed(commit_id):
            return
        df.write.mode("overwrite").parquet(self._folder(commit_id))
        filesystem.write_text(
            self.spark, join_path(self._folder(commit_id), _COMMIT_MARKER), self.kind
        )
        self._schema = df.schema

    def size(self, commit_ids: Iterable[int]) -> int:
        return sum(
            filesystem.get_total_bytes(self.spark, self._folder(commit_id))
            for commit_id in commit_ids
        )

    def folders_before(self, min_retained_id: int) -> list[str]:
        return [
            self._folder(commit_id)
            for commit_id in self.numbers()
            if commit_id < min_retained_id
        ]

    def _read(self, commit_ids: Sequence[int]) -> DataFrame | None:
        if not commit_ids:
            return None
        for commit_id in commit_ids:
            if not self.is_committed(commit_id):
                raise CorruptTableError(
                    f"{self._folder(commit_id)} is missing, so its table would lack rows"
                )
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*map(self._folder, commit_ids))


class VersionedTable(_NumberedFolders):
    """A table in which every commit is a full snapshot."""

    kind = "version"

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the latest version, or the one immediately preceding ``before``; return None if there is none."""
        return self._read(self.numbers()[-1:] if before is None else range(before)[-1:])

    def superseded(self) -> list[str]:
        """List all version folders except the last two, since a retried batch reads the previous version."""
        return self.folders_before(min(self.numbers()[-2:], default=0))


class BatchLog(_NumberedFolders):
    """An append-only table, in which every committed folder holds live data."""

    kind = "batch"

    def read(self, after: int = -1, through: int | None = None) -> DataFrame | None:
        """Read the commits with ids in ``(after, through]``; return None if there are none."""
        return self._read(
            range(
                after + 1,
                (max(self.numbers(), default=-1) if through is None else through) + 1,
            )
        )


class KeyedTable:
    """A merge-on-read upsert table for data too large to rewrite on every batch.

    Each batch writes only its own rows. ``merge_fn`` merges them with the existing rows at read time; its
    result must not depend on row order or on earlier partial merges. Every ``compact_every`` batches, the
    pending changes are compacted into a new base if they are at least as large as the current one. This
    bounds write amplification to a small constant factor. The base is sorted by ``sort_by``, so that
    filters on those columns can skip most of its files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        compact_every: int = 16,
        sort_by: Sequence[str] = (),
    ) -> None:
        self._base = VersionedTable(spark, join_path(path, _BASE))
        self._changes = BatchLog(spark, join_path(path, _CHANGES))
        self._combine = merge_fn
        self._compact_every = compact_every
        self._sort_by = sort_by

    def _compacted_through(self) -> int:
        return max(self._base.numbers(), default=-1)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write ``df`` as the next batch, or as ``batch_id`` unless already committed; return the stored batch."""
        last_compacted_id = self._compacted_through()
        if batch_id is None:
            batch_id = max([last_compacted_id, *self._changes.numbers()]) + 1
        self._changes.commit(df, batch_id)
        pending_ids = range(last_compacted_id + 1, batch_id + 1)
        if pending_ids and len(pending_ids) % self._compact_every == 0:
            if self._changes.size(pending_ids) >= self._base.size(
                self._base.numbers()[-1:]
            ):
                compacted = self.read()
                self._base.commit(
                    compacted.orderBy(*self._sort_by) if self._sort_by else compacted,
                    batch_id,
                )
        return self._changes.read(after=batch_id - 1, through=batch_id)

    def read(self) -> DataFrame | None:
        last_compacted_id = self._compacted_through()
        base = self._base.read(before=last_compacted_id + 1)
        changes = self._changes.read(after=last_compacted_id)
        return base if changes is None else self._combine(union_segments(base, changes))

    def superseded(self) -> list[str]:
        """List the base and change folders that precede the latest compaction."""
        last_compacted_id = self._compacted_through()
        return self._base.folders_before(
            last_compacted_id
        ) + self._changes.folders_before(last_compacted_id)


def list_superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list superseded table folders under ``folder``, which can be deleted once their readers finish."""
    names = filesystem.list_names(spark, folder, "[!._]*")
    if _CHANGES in names:
        return KeyedTable(spark, folder).superseded()
    table = VersionedTable(spark, folder)
    if commit_ids := table.numbers():
        return table.superseded() if table.holds_own_kind(commit_ids[-1]) else []
    subfolders = (name for name in names if name.isidentifier())
    return [
        path
        for name in subfolders
        for path in list_superseded_folders(spark, join_path(folder, name))
    ]
