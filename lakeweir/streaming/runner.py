"""Run streaming queries that write to tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeweir import storage
from lakeweir.operators.merge import Merge
from lakeweir.plans.job import MERGE, Target
from lakeweir.sinks.commits import WriterProgress
from lakeweir.sinks.table import Table

COMPACT_AFTER_MERGES = 32

_STREAM_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch with idempotent write methods.

    Spark replays the last batch after a failure. Each table records the last batch ID committed
    by this stream, so these methods skip writes that are already committed. A batch can write to
    multiple tables, but only once to each.
    """

    rows: DataFrame
    stream_id: str
    number: int

    def write(self, target: Target, rows: DataFrame) -> None:
        """Write rows to a target, unless this batch is already committed to it."""
        last_batch_id = target.table.receipt(self.stream_id)
        if last_batch_id is None or last_batch_id < self.number:
            target.write(
                rows,
                WriterProgress(self.stream_id, self.number, replaces=last_batch_id),
            )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows idempotently."""
        self.write(Target(table), rows)

    def merge(self, table: Table, rows: DataFrame, rule: Merge) -> None:
        """Merge rows idempotently, compacting the table every ``COMPACT_AFTER_MERGES`` merges."""
        self.write(
            Target(table, MERGE, rule, compact_after_merges=COMPACT_AFTER_MERGES), rows
        )


Sink = Callable[[MicroBatch], None]


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_type: str = "parquet",
    **options: Any,
) -> DataFrame:
    """Stream files recursively from a directory, using the given format and reader options."""
    reader = spark.readStream.format(file_type).schema(schema)
    return reader.options(recursiveFileLookup=True, **options).load(
        storage.literal(folder)
    )


def start_stream(
    stream: DataFrame, sink: Sink, checkpoint_location: str, every: str | None = None
) -> StreamingQuery:
    """Start streaming to a sink with trigger interval ``every``, or ``availableNow`` if unset."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batch IDs only reset when it changes.
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _STREAM_ID_PROPERTY
        )
        sink(MicroBatch(batch_df, stream_id, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint_location).start()


def run_available(stream: DataFrame, sink: Sink, checkpoint_location: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    start_stream(stream, sink, checkpoint_location).awaitTermination()
