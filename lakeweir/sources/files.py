"""Incremental file source that reads each file once, in one batch or in size-limited batches."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lakeweir.functions.times import epoch_seconds
from lakeweir.operators.bounded import inline_or_materialize
from lakeweir.operators.windows import SlicedWindow
from lakeweir.sources.batch import Batch, Position
from lakeweir.sources.folder import ReadResult
from lakeweir.sources.ledger import FileLedger

logger = logging.getLogger(__name__)


class FileStore(Protocol):
    """A landing zone for input files: a ``FolderStore`` or an ``ArchiveStore``."""

    def listing(self) -> DataFrame:
        """List each data file's ``file_id``, ``file_path``, ``size_bytes`` and ``modified_at``."""

    def read(self, files: DataFrame) -> ReadResult:
        """Read the records from a subset of the listed files."""


@dataclass(frozen=True)
class FileSource:
    """Reads the files in a store that are not yet in the job's ledger.

    :param ledger_folder: directory that stores the ledger. It is part of the job's checkpoint.
    :param max_bytes_per_run: split a backlog into batches of at most this size, oldest files
        first. A file that exceeds the limit gets its own batch.
    """

    store: FileStore
    ledger_folder: str
    max_bytes_per_run: int | None = None

    def batches(self, position: Position) -> Iterator[Batch]:
        """Yield batches of unread files from one listing; later arrivals wait for the next call."""
        ledger = FileLedger(self.ledger_folder, position)
        backlog = inline_or_materialize(ledger.unread(self.store.listing()))
        if backlog.isEmpty():
            return
        for files, batch_stats in self._portions(backlog):
            logger.info(
                "reading %d files with %d bytes", batch_stats.files, batch_stats.bytes
            )
            result = self.store.read(files)
            ledger = ledger.adding(files, batch_stats.files, batch_stats.newest)
            yield Batch(result.rows, ledger.position, result.rejected)

    def files_read(self, position: Position) -> DataFrame:
        """Return the files processed as of a checkpoint, each with its run number."""
        return FileLedger(self.ledger_folder, position).entries(self.store.listing())

    def _portions(self, backlog: DataFrame) -> Iterator[tuple[DataFrame, Row]]:
        backlog_stats = _totals(backlog)
        if (
            self.max_bytes_per_run is None
            or backlog_stats.bytes <= self.max_bytes_per_run
        ):
            yield backlog, backlog_stats
            return
        queue = inline_or_materialize(
            SlicedWindow.over(backlog, [], ["modified_at", "file_id"])
            .row_number("place")
            .running_sum("bytes_so_far", col("size_bytes"))
            .result()
        )
        files_done = bytes_done = 0
        while files_done < backlog_stats.files:
            within_limit = col("bytes_so_far") <= bytes_done + self.max_bytes_per_run
            pending = queue.where(col("place") > files_done)
            files = pending.where(
                within_limit | (col("place") == files_done + 1)
            ).select(backlog.columns)
            batch_stats = _totals(files)
            yield files, batch_stats
            files_done = files_done + batch_stats.files
            bytes_done = bytes_done + batch_stats.bytes


def _totals(files: DataFrame) -> Row:
    return files.agg(
        count("*").alias("files"),
        F.sum("size_bytes").alias("bytes"),
        epoch_seconds(F.max("modified_at")).alias("newest"),
    ).first()
