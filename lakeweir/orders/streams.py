"""Streaming sinks that maintain tables from order changes.

Each function returns a sink for :func:`lakeweir.streaming.runner.start_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct

from lakeweir.functions.columns import all_not_null
from lakeweir.functions.times import seconds_between, start_of_hour
from lakeweir.orders.feed import (
    CHANGE_TIME,
    FILE_ORDER,
    IS_DELETE,
    KEY,
    STATE,
    TABLE_ORDER,
)
from lakeweir.orders.lake import OrderLake, load_conf_schema
from lakeweir.sinks.definition import MERGE_ON_READ
from lakeweir.sources.snapshots import SnapshotTable
from lakeweir.streaming.sinks import (
    IncrementalAggregateSink,
    DeduplicatingLogSink,
    LiveTotalsSink,
    UpsertSink,
    ValidatedLinesSink,
)

LATE_AFTER_SECONDS = 24 * 60 * 60


def order_table_sink(lake: OrderLake, initial_orders: DataFrame) -> UpsertSink:
    """Upsert change records into the order table, creating it from ``initial_orders`` if missing.

    The table also stores the change ordering columns. They are null in the initial rows, so any
    change supersedes those rows. It uses merge-on-read to keep writes small for small batches.
    """
    orders = lake.table("orders")
    if not orders.exists():
        column_types = zip(FILE_ORDER, ("timestamp_ntz", "bigint", "bigint"))
        null_ordering_columns = {
            name: lit(None).cast(dtype) for name, dtype in column_types
        }
        initial_df = initial_orders.withColumns(null_ordering_columns)
        lake.create_orders(initial_df, partition_by=[STATE], table_type=MERGE_ON_READ)
    return UpsertSink(orders, KEY, FILE_ORDER)


def csv_records_sink(lake: OrderLake) -> ValidatedLinesSink:
    """Append valid tab-separated lines to a typed table and quarantine invalid ones."""
    schema = load_conf_schema("change_record").columns
    return ValidatedLinesSink(
        lake.table("csv_records"), lake.table("quarantine"), schema
    )


def change_log_sink(lake: OrderLake) -> DeduplicatingLogSink:
    """Write a deduplicated change log. The stream must exclude ``file_id`` and ``line_no``."""
    return DeduplicatingLogSink(lake.table("change_log"), CHANGE_TIME)


def hourly_changes_sink(
    lake: OrderLake, inventory: DataFrame
) -> IncrementalAggregateSink:
    """Count changes by operation type, and those over a day late, per event-time hour."""
    op = col("op")
    is_late = seconds_between(col(CHANGE_TIME), col("landed_at")) > LATE_AFTER_SECONDS
    counts = {
        "records": F.count("*"),
        "initial_loads": count_if(op.isNull()),
        "inserts": count_if(op == "I"),
        "updates": count_if(op == "U"),
        "deletes": count_if(op == "D"),
        "late_records": count_if(is_late),
    }

    def count_by_hour(changes: DataFrame) -> DataFrame:
        return (
            changes.join(inventory.select("file_id", "landed_at"), "file_id", "left")
            .groupBy(start_of_hour(col(CHANGE_TIME)).alias("hour_start"))
            .agg(*[count.alias(name) for name, count in counts.items()])
        )

    update_exprs = {name: f"target.{name} + source.{name}" for name in counts}
    return IncrementalAggregateSink(
        lake.table("hourly_changes"), ["hour_start"], count_by_hour, update_exprs
    )


def change_status_sink(
    lake: OrderLake, source: SnapshotTable
) -> IncrementalAggregateSink:
    """Track each order line's change count, first and last change times, and latest status.

    Only streamed rows appended in the source table's current lineage are included.
    """

    def aggregate_line_status(df: DataFrame) -> DataFrame:
        is_appended = source.is_appended(after=None, upto=source.current_snapshot())
        latest = F.max(struct(*TABLE_ORDER, expr(IS_DELETE).alias("is_delete")))
        return (
            df.where(is_appended & all_not_null(KEY))
            .groupBy(*KEY)
            .agg(
                F.count("*").alias("changes"),
                F.min(CHANGE_TIME).alias("first_changed_at"),
                latest[CHANGE_TIME].alias("last_changed_at"),
                latest["row_id"].alias("last_row_id"),
                latest["is_delete"].alias("is_deleted"),
            )
        )

    is_newer = (
        "(source.last_changed_at, source.last_row_id)"
        " > (target.last_changed_at, target.last_row_id)"
    )
    update_exprs = {
        "changes": "target.changes + source.changes",
        "first_changed_at": "least(target.first_changed_at, source.first_changed_at)",
        **{
            name: f"if({is_newer}, source.{name}, target.{name})"
            for name in ("last_changed_at", "last_row_id", "is_deleted")
        },
    }
    return IncrementalAggregateSink(
        lake.table("change_status"), KEY, aggregate_line_status, update_exprs
    )


def invoice_totals_sink(lake: OrderLake) -> LiveTotalsSink:
    """Maintain each invoice's line count, units and amount, excluding deleted order lines."""
    return LiveTotalsSink(
        latest=UpsertSink(lake.table("latest_changes"), KEY, FILE_ORDER),
        totals=lake.table("invoice_totals"),
        group_by=["invoiceid"],
        is_live=f"NOT {IS_DELETE}",
        count_as="order_lines",
        sums={"units": "quantity", "amount": "price * quantity"},
    )
