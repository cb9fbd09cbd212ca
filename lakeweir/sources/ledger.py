"""Track which files a job has processed.

A timestamp watermark alone misses late-arriving files, such as slow uploads, that appear after a
run with an earlier modification time. Processed files are therefore recorded in a Parquet ledger
whose parts are listed in the checkpoint. A part is committed only once a saved checkpoint lists it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from lakeweir import storage
from lakeweir.errors import CheckpointError
from lakeweir.functions.times import epoch_seconds
from lakeweir.operators.bounded import create_empty_df
from lakeweir.sources.batch import Position
from lakeweir.workspace import require_shared_storage

# Checkpoint key for the latest modification time of any processed file, in epoch seconds.
LAST_PROCESSED_TIME_KEY = "last_processed_time"
MAX_PARTS = 30

_PARTS = "ledger"
_START = "ledger_start"
_RUN = "run_no"
_FILES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class FileLedger:
    """The ledger of processed files stored in a directory, as of a given checkpoint.

    If a checkpoint contains only ``last_processed_time``, all files modified at or before that
    time are treated as processed. The ledger tracks files from that point on.
    """

    folder: str
    position: Position

    def entries(self, listing: DataFrame) -> DataFrame:
        """Return the processed files, with the store's listing columns and ``run_no``."""
        spark = listing.sparkSession
        schema = StructType([*listing.schema, StructField(_RUN, IntegerType())])
        paths = [storage.literal(f"{self.folder}/{part}") for part in self._parts]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def unread(self, listing: DataFrame) -> DataFrame:
        """Return the listed files that are new or have been modified since they were processed."""
        if self._start is not None:
            listing = listing.where(epoch_seconds(col("modified_at")) > self._start)
        if self._parts:
            unread = listing.join(
                self.entries(listing), ["file_id", "modified_at"], "anti"
            )
            return unread.select(*listing.columns)
        return listing

    def adding(self, files: DataFrame, count: int, max_mtime: float) -> FileLedger:
        """Write a ledger part for the next run's files. Saving the returned position commits it."""
        require_shared_storage(files.sparkSession, self.folder)
        run_no = self.position.get(_RUN, 0) + 1
        parts = self._parts
        new_part = uuid.uuid4().hex
        entries = files.withColumn(_RUN, lit(run_no))
        if len(parts) < MAX_PARTS:
            entries = entries.coalesce(1 + count // _FILES_PER_TASK)
        else:
            entries = entries.unionByName(self.entries(files)).hint("rebalance")
            parts = []
        entries.write.parquet(f"{self.folder}/{new_part}")
        position = {
            LAST_PROCESSED_TIME_KEY: max(
                max_mtime, self.position.get(LAST_PROCESSED_TIME_KEY) or max_mtime
            ),
            _RUN: run_no,
            _START: self._start,
            _PARTS: [*parts, new_part],
        }
        return FileLedger(self.folder, position)

    @property
    def _parts(self) -> list[str]:
        return self.position.get(_PARTS, [])

    @property
    def _start(self) -> float | None:
        start = self.position.get(
            _START if _PARTS in self.position else LAST_PROCESSED_TIME_KEY
        )
        if start is not None and type(start) not in (int, float):
            raise CheckpointError(f"the checkpoint's time is not a number: {start!r}")
        return start
