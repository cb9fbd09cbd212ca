"""Incremental load job: read new input, transform it, write it, then commit the checkpoint."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeweir.errors import CheckpointError, SpecError, TableError
from lakeweir.operators.merge import Merge
from lakeweir.plans.checkpoint import Checkpoint
from lakeweir.sinks.catalog import CatalogTable
from lakeweir.sinks.commits import WriterProgress
from lakeweir.sinks.definition import TableDefinition
from lakeweir.sinks.quarantine import quarantine
from lakeweir.sinks.table import Table
from lakeweir.sources.batch import Position, Source

APPEND = "append"
OVERWRITE = "overwrite"
MERGE = "merge"
WRITE_MODES = (APPEND, OVERWRITE, MERGE)
PREVIEW_ROWS = 20

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """A target table and its write options.

    :param merge: the merge rule to apply in ``merge`` mode.
    :param definition: used to create the table on the first write if it does not exist.
    :param add_columns: add any columns in ``definition`` that the existing table is missing.
    :param compact_after_merges: compact a merge-on-read folder table once it has this many
        pending deltas.
    :param skip_empty: skip the write for an empty batch, even in ``overwrite`` mode.
    """

    table: Table | CatalogTable
    mode: str = APPEND
    merge: Merge | None = None
    definition: TableDefinition | None = None
    add_columns: bool = False
    compact_after_merges: int | None = None
    skip_empty: bool = False

    def __post_init__(self) -> None:
        if self.mode not in WRITE_MODES:
            raise SpecError("write_mode", f"{self.mode!r} is not one of {WRITE_MODES}")
        if self.mode == MERGE and self.merge is None:
            raise SpecError("merge_query", "the write mode merge needs a merge rule")

    def write(self, df: DataFrame, progress: WriterProgress | None = None) -> None:
        """Write one batch."""
        if self.skip_empty and df.isEmpty():
            return
        if self.definition:
            self.table.create_if_missing(self.definition)
            if self.add_columns:
                self.table.add_missing_columns(self.definition.schema)
        if self.mode == MERGE:
            self.table.merge(df, self.merge, progress)
            self._compact_if_due()
        elif self.mode == OVERWRITE:
            self.table.overwrite(df, progress)
        else:
            self.table.append(df, progress)

    def _compact_if_due(self) -> None:
        threshold = self.compact_after_merges
        if (
            threshold
            and isinstance(self.table, Table)
            and self.table.pending_deltas() >= threshold
        ):
            self.table.compact()


@dataclass(frozen=True)
class Run:
    """The result of a completed run: the transformed batch and its end position."""

    rows: DataFrame
    position: Position

    def preview(
        self, order_by: Sequence[str] = (), limit: int = PREVIEW_ROWS
    ) -> DataFrame:
        """Return the first ``limit`` rows of the batch, or arbitrary rows without ``order_by``."""
        return (self.rows.orderBy(*order_by) if order_by else self.rows).limit(limit)


@dataclass(frozen=True)
class Job:
    """Loads new input from a source into a target.

    Every write records its start and end positions in the target as writer progress. If the job
    stops between a write and its checkpoint, the next run recovers the checkpoint from that
    record instead of repeating the write. This gives exactly-once writes to folder tables.
    Errors propagate to the caller.

    :param target: None to read and transform only; the checkpoint still advances.
    :param full_refresh: read all input, regardless of the checkpoint.
    :param commit_checkpoint: False for a trial run that leaves the same input pending.
    :param quarantine_table: receives the lines that the source rejects.
    """

    source: Source
    checkpoint: Checkpoint
    target: Target | None = None
    transform: Callable[[DataFrame], DataFrame] | None = None
    full_refresh: bool = False
    commit_checkpoint: bool = True
    quarantine_table: Table | None = None

    @property
    def folder_table(self) -> Table:
        """The target folder table, for maintenance. Catalogs maintain their own tables."""
        table = self.target and self.target.table
        if not isinstance(table, Table):
            raise TableError("the job does not write to a folder table")
        return table

    def run(self) -> Run | None:
        """Load the next batch. If there is no new input, write nothing and return None."""
        return next(self._runs(), None)

    def catch_up(self) -> int:
        """Load batches until the backlog is empty, and return the batch count."""
        return sum(1 for _ in self._runs())

    def roll_back(self, version: int) -> None:
        """Roll back the job's runs after a target table version, making their input pending again.

        Both the table and the checkpoint are restored. If the process crashes between the two
        steps, the next run completes the rollback from the recorded writer progress.
        """
        table = self.folder_table
        writer_id = self.checkpoint.path
        base_state = table.receipt(writer_id, version)
        states = (
            table.receipt(writer_id, v)
            for v in range(version, table.current_snapshot() + 1)
        )
        first_reverted = next((state for state in states if state != base_state), None)
        if first_reverted is None:
            raise TableError(
                f"{writer_id} wrote nothing to {table.path} after version {version}"
            )
        last_state = table.receipt(writer_id)
        table.restore(
            version,
            self._receipt(self.checkpoint.load(), first_reverted["from"], last_state),
        )
        self.checkpoint.save(first_reverted["from"])

    def _runs(self) -> Iterator[Run]:
        # Read writer progress first, so this run's commit fails if a concurrent run commits sooner.
        last_state = (
            self.target.table.receipt(self.checkpoint.path) if self.target else None
        )
        position = self._stored_position()
        if last_state and last_state["from"] == position != last_state["to"]:
            logger.info(
                "%s: the last write has no checkpoint yet", self.checkpoint.path
            )
            position = last_state["to"]
            self._save(position)
            if (
                self.full_refresh
                and last_state.get("full")
                and self.target.mode != OVERWRITE
            ):
                return

        for batch in self.source.batches({} if self.full_refresh else position):
            df = self.transform(batch.rows) if self.transform else batch.rows
            if batch.rejected is not None:
                self._set_aside(batch.rejected)
            if self.target:
                progress = self._receipt(
                    position, batch.position, last_state, self.full_refresh
                )
                self.target.write(df, progress if self.commit_checkpoint else None)
                last_state = progress.note
            position = batch.position
            self._save(position)
            logger.info("%s: loaded a batch", self.checkpoint.path)
            yield Run(df, position)

    def _receipt(
        self,
        start: Position,
        end: Position,
        last_state: object,
        full_refresh: bool = False,
    ) -> WriterProgress:
        state = {"from": start, "to": end, "full": full_refresh}
        return WriterProgress(self.checkpoint.path, state, replaces=last_state)

    def _stored_position(self) -> Position:
        try:
            return self.checkpoint.load()
        except CheckpointError:
            if not self.full_refresh:
                raise
            logger.warning(
                "%s is damaged; the full refresh replaces it", self.checkpoint.path
            )
            return {"damaged": True}

    def _set_aside(self, rejected: DataFrame) -> None:
        if self.quarantine_table is None:
            raise SpecError(
                "quarantine_table", "the source rejects lines, which need a table"
            )
        quarantine(self.quarantine_table, rejected)

    def _save(self, position: Position) -> None:
        if self.commit_checkpoint:
            self.checkpoint.save(position)
