"""Snapshot-based reads of the order system's source table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeweir.orders.feed import MARCH_11, MARCH_21, OrderFeed


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's validity interval, commit size, and whether it is the latest."""
    return OrderFeed(spark, data_dir).source_table().describe_history()


def snapshot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots an incremental read can start from, with the table's row count at each."""
    table = OrderFeed(spark, data_dir).source_table()
    return table.describe_lineage(table.current_snapshot()).drop("rows_appended_since")


def snapshot_read_as_of(
    spark: SparkSession, data_dir: str, timestamp: datetime = MARCH_21
) -> DataFrame:
    """Read the full table as of a timestamp, to reproduce or verify an earlier load."""
    return OrderFeed(spark, data_dir).source_table().as_of(timestamp).read()


def snapshot_incremental_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = MARCH_11,
    end: datetime = MARCH_21,
) -> DataFrame:
    """Read the rows appended between the snapshots current at ``start`` and ``end``."""
    table = OrderFeed(spark, data_dir).source_table()
    start_id, end_id = (
        table.as_of(timestamp).current_snapshot() for timestamp in (start, end)
    )
    return table.read_appended(start_id, end_id)


def snapshot_net_changes(
    spark: SparkSession, data_dir: str, start: datetime = MARCH_11
) -> DataFrame:
    """Return net row changes since ``start``, including those from overwrites and deletes."""
    table = OrderFeed(spark, data_dir).source_table()
    changes = table.net_changes(
        table.as_of(start).current_snapshot(), table.current_snapshot()
    )
    return changes.selectExpr("row_id", "change_type", "* EXCEPT (row_id, change_type)")


def snapshot_withdrawn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that were rolled back after being visible to readers, for downstream cleanup."""
    return OrderFeed(spark, data_dir).source_table().read_withdrawn()
