"""Table sources that run an initial full load followed by incremental reads."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakeweir.errors import CheckpointError
from lakeweir.operators.merge import INSERT
from lakeweir.sinks.table import Table
from lakeweir.sources.batch import Batch, Position

# Checkpoint key for the id of the last processed snapshot.
LAST_PROCESSED_SNAPSHOT_KEY = "last_processed_snapshot"


class VersionedTable(Protocol):
    """A table with snapshots: a ``Table``, a ``CatalogTable`` or a ``SnapshotTable``."""

    def current_snapshot(self) -> int | None:
        """Return the current snapshot id, or None if there is none yet."""

    def descends_from(self, snapshot: int, ancestor: int) -> bool:
        """Return whether ``snapshot`` is ``ancestor`` or one of its descendants."""

    def read(self, snapshot: int | None = None) -> DataFrame:
        """Return all rows of a snapshot."""

    def read_appended(self, after: int, upto: int) -> DataFrame:
        """Return the rows appended between ``after`` (exclusive) and ``upto`` (inclusive)."""


@dataclass(frozen=True)
class TableSource:
    """Reads the rows appended to a table since the checkpointed snapshot.

    :param follow_rollbacks: if the checkpointed snapshot was rolled back, continue with the
        appends that it did not include. By default the run fails, since previously loaded rows
        may have been rolled back.
    :param snapshot_column: add a column of this name containing the batch's end snapshot id.
    """

    table: VersionedTable
    follow_rollbacks: bool = False
    snapshot_column: str | None = None

    def batches(self, position: Position) -> Iterator[Batch]:
        """Yield one batch, or nothing if the table has no snapshot or is unchanged."""
        last = _parse_last_snapshot(position)
        current = self.table.current_snapshot()
        if current is None or current == last:
            return
        if last is None:
            df = self.table.read(current)
        elif self.follow_rollbacks or self.table.descends_from(current, last):
            df = self.table.read_appended(last, current)
        else:
            raise CheckpointError(
                f"snapshot {last} is no ancestor of the current one, {current}"
            )
        if self.snapshot_column:
            df = df.withColumn(self.snapshot_column, lit(current).cast("bigint"))
        yield Batch(df, {LAST_PROCESSED_SNAPSHOT_KEY: current})


@dataclass(frozen=True)
class ChangeFeedSource:
    """Reads a table's change feed, including the updates and deletes that append-only reads miss.

    Rows have the schema of ``Table.read_changes``. The first batch is the full table as inserts.
    """

    table: Table

    def batches(self, position: Position) -> Iterator[Batch]:
        """Yield one batch, or nothing if the table does not exist or has no new version."""
        last = _parse_last_snapshot(position)
        current = self.table.current_snapshot()
        if current is None or current == last:
            return
        if last is None:
            version = lit(current).cast("bigint").alias("commit_version")
            df = self.table.read(current).select(
                version, lit(INSERT).alias("change_type"), "*"
            )
        elif self.table.descends_from(current, last):
            df = self.table.read_changes(last, current)
        else:
            raise CheckpointError(
                f"the table at {self.table.path} has no version {last}"
            )
        yield Batch(df, {LAST_PROCESSED_SNAPSHOT_KEY: current})


def _parse_last_snapshot(position: Position) -> int | None:
    raw_value = position.get(LAST_PROCESSED_SNAPSHOT_KEY)
    try:
        return None if raw_value is None else int(str(raw_value))
    except ValueError as error:
        raise CheckpointError(
            f"{LAST_PROCESSED_SNAPSHOT_KEY} is not a snapshot id: {raw_value!r}"
        ) from error
