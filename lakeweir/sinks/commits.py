"""Table versions and the commit log.

A write first stages its rows in a new folder that is invisible to readers, then publishes a
numbered JSON commit file listing the folders in the new version. Publishing is atomic, and only
one writer can publish a given version number. This is sufficient for atomic overwrites, safe
restarts and concurrent jobs.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from lakeweir import storage
from lakeweir.errors import CommitConflict, TableError
from lakeweir.sinks.definition import TableDefinition


class DataFolder(NamedTuple):
    """The data folder from a single write and its active partitions."""

    path: str
    partitions: Sequence[str]

    @property
    def generation(self) -> int:
        """The generation in which the data was written, parsed from the path."""
        return int(self.path.split("/")[1].partition("=")[2])


class PartitionSlice(NamedTuple):
    """The files added to one partition by a single write."""

    path: str
    partition: str


class DeleteKeyFolder(NamedTuple):
    """The delete keys from one merge-on-read merge, which mark older rows as superseded."""

    path: str
    columns: Sequence[str]


@dataclass(frozen=True)
class WriterProgress:
    """A writer's progress marker, committed atomically with its data.

    After a crash, the marker shows whether the last write was committed. ``replaces`` is the marker
    the writer read when it started. If the stored marker has since changed, another instance of the
    writer is running and the commit is rejected.
    """

    writer: str
    note: Any
    replaces: Any = None


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    :param data: the data folders in this version.
    :param retired: the delete key folders that mark rows in older data folders as deleted.
    :param generation: the number of delete key folders committed so far. Delete keys apply only to
        rows written in an earlier generation.
    :param added: the data folder written by this commit.
    :param change_folder: the change feed folder written by this commit, if any.
    """

    version: int
    kind: str
    definition: TableDefinition
    committed_at: str | None = None
    data: Sequence[DataFolder] = ()
    retired: Sequence[DeleteKeyFolder] = ()
    generation: int = 0
    added: DataFolder | None = None
    change_folder: str | None = None
    receipts: Mapping[str, Any] = field(default_factory=dict)

    @property
    def pieces(self) -> set[PartitionSlice]:
        """The partition slices that hold this version's data."""
        return {
            PartitionSlice(path, partition)
            for path, active in self.data
            for partition in active
        }

    @property
    def partitions(self) -> set[str]:
        """The relative paths of the partitions that contain files."""
        return {partition_slice.partition for partition_slice in self.pieces}

    def successor(self, operation: str, progress: WriterProgress | None) -> Commit:
        """Return the next version with the same data, recording any writer progress."""
        progress_by_writer = dict(self.receipts)
        if progress:
            if progress_by_writer.get(progress.writer) != progress.replaces:
                raise CommitConflict(
                    f"another run of {progress.writer} wrote to the table"
                )
            progress_by_writer[progress.writer] = progress.note
        base = replace(self, added=None, change_folder=None)
        return replace(
            base, version=self.version + 1, kind=operation, receipts=progress_by_writer
        )

    def adding(self, folder: DataFolder) -> Commit:
        """Return this version with a data folder added, unless the folder has no partitions."""
        return (
            replace(self, data=(*self.data, folder), added=folder)
            if folder.partitions
            else self
        )

    def retiring(self, keys: DeleteKeyFolder) -> Commit:
        """Return a copy in which existing rows matching the given keys are marked as deleted."""
        return replace(
            self, retired=(*self.retired, keys), generation=self.generation + 1
        )

    def keeping(self, slices: Collection[PartitionSlice]) -> Commit:
        """Return a copy containing only the given partition slices."""
        folders = [
            DataFolder(
                path, [partition for partition in active if (path, partition) in slices]
            )
            for path, active in self.data
        ]
        data = tuple(folder for folder in folders if folder.partitions)
        return replace(self, data=data, retired=self.retired if data else ())

    def only(self, partitions: Collection[str]) -> Commit:
        """Return a copy containing only the given partitions."""
        return self.keeping(
            {slice_ for slice_ in self.pieces if slice_.partition in partitions}
        )

    def without(self, partitions: Collection[str]) -> Commit:
        """Return a copy excluding the given partitions."""
        return self.only(self.partitions.difference(partitions))

    def emptied(self) -> Commit:
        """Return a copy with no data."""
        return self.only(())


class CommitLog:
    """The log of numbered commit files for a path-based table."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._table_path = table_path
        self._last_seen = 0

    def latest_version(self) -> int | None:
        """Find the latest version by exponential search, since version numbers are contiguous."""
        if not self._has(self._last_seen):
            return None
        version, step = self._last_seen, 1
        while self._has(version + step):
            version, step = version + step, step * 2
        while step := step // 2:
            if self._has(version + step):
                version += step
        self._last_seen = version
        return version

    def read(self, version: int | None = None) -> Commit:
        """Read the commit for a version, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if version is None:
            raise TableError(f"there is no table at {self._table_path}")
        try:
            payload = json.loads(storage.read_text(self._spark, self._path(version)))
        except FileNotFoundError as error:
            raise TableError(
                f"the table at {self._table_path} has no version {version}"
            ) from error
        decoded = {
            "definition": TableDefinition.from_json(payload["definition"]),
            "data": tuple(DataFolder(*folder) for folder in payload["data"]),
            "retired": tuple(DeleteKeyFolder(*folder) for folder in payload["retired"]),
            "added": payload["added"] and DataFolder(*payload["added"]),
        }
        return Commit(**{**payload, **decoded})

    def publish(self, commit: Commit) -> bool:
        """Publish a commit atomically. Return False if another writer committed that version."""
        payload = {
            **vars(commit),
            "definition": commit.definition.to_json(),
            "committed_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
        }
        return storage.write_text_if_absent(
            self._spark, self._path(commit.version), json.dumps(payload)
        )

    def _has(self, version: int) -> bool:
        return storage.exists(self._spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self._table_path}/_commits/{version:012d}.json"
