"""Tests that streaming sinks are idempotent and independent of batch order."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count

from lakeweir.plans.summary import SummaryTable
from lakeweir.sinks.definition import TableDefinition
from lakeweir.sinks.table import Table
from lakeweir.streaming import runner
from lakeweir.streaming.runner import MicroBatch, read_file_stream, run_available
from lakeweir.streaming.sinks import (
    IncrementalAggregateSink,
    DeduplicatingLogSink,
    LiveTotalsSink,
    UpsertSink,
)
from tests.odd_feed import march
from tests.support import (
    NO_BROADCAST_CONF,
    multiset,
    create_df,
    count_shuffled_rows,
    session_settings,
    collect_stage_metrics,
)

SCHEMA = "invoice int, item int, at timestamp_ntz, units int"


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name))


def feed(spark, sink, *batches: list[tuple]) -> None:
    """Write each batch to the sink, then replay the last one to simulate a retry."""
    for batch_id in [*range(len(batches)), len(batches) - 1]:
        sink(
            MicroBatch(create_df(spark, SCHEMA, *batches[batch_id]), "stream", batch_id)
        )


def test_restart_after_post_write_failure_does_not_double_count(spark, tmp_path, table):
    count_sink = IncrementalAggregateSink(
        table("counts"),
        ["invoice"],
        lambda df: df.groupBy("invoice").agg(count("*").alias("n")),
        {"n": "target.n + source.n"},
    )

    def write_then_fail(batch: MicroBatch) -> None:
        count_sink(batch)
        raise OSError("the process died")

    def write_input_and_run(name: str, sink) -> None:
        input_df = create_df(spark, SCHEMA, (1, 1, None, 1), (None, 1, None, 1))
        input_df.write.parquet(str(tmp_path / "raw" / name))
        stream = read_file_stream(spark, str(tmp_path / "raw"), input_df.schema)
        run_available(stream, sink, str(tmp_path / "state"))

    with pytest.raises(StreamingQueryException):
        write_input_and_run("first", write_then_fail)
    write_input_and_run("second", count_sink)

    assert multiset(count_sink.table.read()) == multiset([(1, 2), (None, 2)])


def test_upsert_sink_ignores_stale_changes_and_compacts_deltas(
    spark, table, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_AFTER_MERGES", 1)
    sink = UpsertSink(table("latest"), ["invoice", "item"], ["at"])
    first_batch = [(1, 1, march(9), 5), (1, 2, None, 1), (None, 1, march(9), 1)]
    feed(spark, sink, first_batch, [(1, 1, march(8), 6), (1, 2, march(1), 2)])

    assert multiset(sink.table.read()) == multiset(
        [(1, 1, march(9), 5), (1, 2, march(1), 2)]
    )
    assert sink.table.pending_deltas() == 0


def test_log_sink_deduplicates_records(spark, table):
    sink = DeduplicatingLogSink(table("log"), "at")
    records = [(1, None, None, 1), (1, 1, march(9), 5), (1, 1, march(9), 6)]
    feed(spark, sink, [*records[:2], records[0]], records)

    assert multiset(sink.table.read().drop("change_date")) == multiset(records)


def test_log_sink_handles_empty_batches_and_null_values(spark, table):
    sink = DeduplicatingLogSink(table("log"), "at")
    records = [
        (None, None, None, None),
        (1, None, march(9), None),
        (None, 1, march(9), None),
    ]
    with session_settings(spark, NO_BROADCAST_CONF):
        feed(spark, sink, [], records[:2] * 2, [], records * 2)

    assert multiset(sink.table.read().drop("change_date")) == multiset(records)


def test_log_sink_joins_each_batch_once(spark, table):
    sink = DeduplicatingLogSink(table("log"), "at")
    records = [(invoice, 1, march(9), 1) for invoice in range(20_000)]
    feed(spark, sink, records[:100])
    batch = MicroBatch(create_df(spark, SCHEMA, *records), "stream", 1)

    # The full batch is shuffled once for in-batch deduplication and once for the join.
    with session_settings(spark, NO_BROADCAST_CONF):
        stages = collect_stage_metrics(spark, lambda: sink(batch))
    assert sum(stage.shuffleWriteRecords() == len(records) for stage in stages) == 2
    assert multiset(sink.table.read().drop("change_date")) == multiset(records)


def test_totals_sink_retracts_superseded_and_deleted_rows(spark, table):
    upsert_sink = UpsertSink(table("latest"), ["invoice", "item"], ["at"])
    sums = {"units": "units"}
    sink = LiveTotalsSink(
        upsert_sink, table("totals"), ["invoice"], "units >= 0", "lines", sums
    )
    first_batch = [
        (1, 1, march(2), 5),
        (1, 2, march(2), 7),
        (2, 1, march(2), 1),
        (3, 1, march(2), -1),
    ]
    feed(
        spark,
        sink,
        first_batch,
        [(1, 1, march(3), 6), (2, 1, march(3), -1), (3, 1, march(1), 9)],
    )

    assert multiset(sink.totals.read()) == multiset([(1, 2, 13)])


def test_totals_sink_aggregates_only_affected_groups(spark, table):
    upsert_sink = UpsertSink(table("latest"), ["invoice", "item"], ["at"])
    sink = LiveTotalsSink(
        upsert_sink, table("totals"), ["invoice"], "true", "lines", {"units": "units"}
    )
    feed(spark, sink, [(invoice, 1, march(2), 1) for invoice in range(20_000)])
    single_row_batch = MicroBatch(
        create_df(spark, SCHEMA, (7, 2, march(3), 4)), "stream", 1
    )

    with session_settings(spark, NO_BROADCAST_CONF):
        assert count_shuffled_rows(spark, lambda: sink(single_row_batch)) < 100
    assert multiset(sink.totals.read().where("lines > 1")) == multiset([(7, 2, 5)])


def test_summary_refresh_is_idempotent_and_drops_empty_groups(spark, table):
    source_df = create_df(
        spark, "state string, units int", ("A", 1), (None, None), (None, 2)
    )
    source = table("source").create(
        TableDefinition(source_df.schema, change_feed=True), source_df
    )
    summary = SummaryTable(
        source, table("summary"), ["state"], "lines", {"units": "units"}
    )
    assert summary.refresh()

    source.update({"state": "NULL"}, where="state = 'A'")
    assert summary.refresh() and not summary.refresh()
    assert multiset(summary.table.read()) == multiset([(None, 3, 3)])
