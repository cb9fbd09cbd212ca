"""Strategies for merging change records into the orders table.

Unless noted otherwise, each function creates the table from its initial rows, upserts the latest
change per order line in each run, and returns the resulting table.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lakeweir.functions.columns import all_not_null
from lakeweir.operators.compare import merge_effects
from lakeweir.operators.merge import insert_new, upsert
from lakeweir.operators.merge_statement import parse_merge_statement
from lakeweir.orders.feed import (
    CHANGE_TIME,
    FILE_ORDER,
    IS_DELETE,
    KEY,
    LINE_ID,
    MARCH_30,
    STATE,
    TABLE_ORDER,
    THREE_RUNS,
    TWO_RUNS,
    VALUE_COLUMNS,
    OrderFeed,
    Schedule,
    is_at_or_before,
)
from lakeweir.orders.lake import DATABASE, OrderLake, load_conf_sql, aggregate_by_state
from lakeweir.plans.history import VersionHistory
from lakeweir.plans.summary import SummaryTable
from lakeweir.sinks.definition import MERGE_ON_READ
from lakeweir.streaming.runner import MicroBatch
from lakeweir.workspace import materialize, staged

INVOICES_PER_JOURNAL_PARTITION = 10_000_000

UPSERT_LATEST = upsert(KEY, FILE_ORDER)
UPSERT_IF_NEWER = upsert(KEY, FILE_ORDER, only_if_newer=[CHANGE_TIME])
UPSERT_IF_LATER_IN_FILE_ORDER = upsert(KEY, FILE_ORDER, only_if_newer=FILE_ORDER)


def merge_copy_on_write(
    spark: SparkSession, data_dir: str, since: datetime = MARCH_30
) -> DataFrame:
    """Merge the last day's files into a copy-on-write table and return merge metrics per state."""
    feed = OrderFeed(spark, data_dir)
    orders = OrderLake(spark).create_orders(feed.opening_orders(), partition_by=[STATE])
    _, batch_df = feed.deliveries([since, None])
    before_df = orders.read()
    latest_df = materialize(UPSERT_LATEST.source_rows(batch_df))
    orders.merge(latest_df, replace(UPSERT_LATEST, using=None))
    return merge_effects(
        before_df, orders.read(), latest_df, UPSERT_LATEST, [STATE]
    ).drop("deleted")


def merge_on_read(
    spark: SparkSession, data_dir: str, runs: Schedule = THREE_RUNS
) -> DataFrame:
    """Upsert into a merge-on-read table, which writes only deltas and applies them at read time."""
    feed = OrderFeed(spark, data_dir)
    lake = OrderLake(spark)
    orders = lake.create_orders(
        feed.opening_orders(), partition_by=[STATE], table_type="mor"
    )
    for batch_df in feed.deliveries(runs):
        orders.merge(batch_df, UPSERT_LATEST)
    return lake.table("orders").read()


def merge_on_read_compaction(
    spark: SparkSession, data_dir: str, runs: Schedule = THREE_RUNS
) -> DataFrame:
    """Compact a merge-on-read table before the last run, showing that its data is unchanged.

    Return totals per state at three stages: ``before`` compaction, ``compacted`` and ``final``.
    """
    feed = OrderFeed(spark, data_dir)
    lake = OrderLake(spark)
    table_settings = {"partition_by": [STATE], "table_type": MERGE_ON_READ}
    orders = lake.create_orders(feed.opening_orders(), **table_settings)

    def run_merge_job(run_time: datetime | None) -> int:
        available_files = feed.change_files().where(
            is_at_or_before("modified_at", run_time)
        )
        lake.job("parquet_merge", archive=available_files).run()
        return orders.current_snapshot()

    *earlier_runs, last_run = runs
    before_version = max(map(run_merge_job, earlier_runs), default=0)
    versions = {
        "before": before_version,
        "compacted": orders.compact(),
        "final": run_merge_job(last_run),
    }
    stage_dfs = [
        aggregate_by_state(orders.read(version), stage)
        for stage, version in versions.items()
    ]
    return reduce(DataFrame.unionByName, stage_dfs)


def merge_user_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a custom ``MERGE INTO`` statement that deletes, reprices or inserts order lines."""
    rule = parse_merge_statement(
        spark, load_conf_sql("reprice_orders"), f"{DATABASE}.orders"
    )
    feed = OrderFeed(spark, data_dir)
    orders = OrderLake(spark).create_orders(feed.opening_orders())
    orders.merge(feed.changes(), rule)
    return orders.read()


def merge_with_deletes(
    spark: SparkSession, data_dir: str, runs: Schedule = TWO_RUNS
) -> DataFrame:
    """Upsert changes and hard-delete order lines whose latest change is a delete."""
    feed = OrderFeed(spark, data_dir)
    orders = OrderLake(spark).create_orders(feed.opening_orders(), partition_by=[STATE])
    for batch_df in feed.deliveries(runs):
        orders.merge(batch_df, upsert(KEY, FILE_ORDER, delete_when=IS_DELETE))
    return orders.read()


def merge_recency_guard(
    spark: SparkSession, data_dir: str, runs: Schedule = THREE_RUNS
) -> DataFrame:
    """Track each row's change timestamp so late-arriving changes never overwrite newer data."""
    feed = OrderFeed(spark, data_dir)
    orders = OrderLake(spark).create_orders(feed.timed_opening_orders())
    for batch_df in feed.deliveries(runs):
        orders.merge(batch_df.where(all_not_null(KEY)), UPSERT_IF_NEWER)
    return orders.read()


def merge_with_tombstones(
    spark: SparkSession, data_dir: str, runs: Schedule = THREE_RUNS
) -> DataFrame:
    """Keep timestamped tombstones so older, late-arriving changes cannot reinsert deleted rows.

    Soft-deleted rows remain in the table but are excluded from the result. Each row also stores
    its source file and line number, so the result does not depend on how files are batched.
    """
    feed = OrderFeed(spark, data_dir)
    initial_df = feed.versioned_opening_orders().withColumn("is_deleted", lit(False))
    orders = OrderLake(spark).create_orders(initial_df)
    for batch_df in feed.deliveries(runs):
        flagged_df = batch_df.where(all_not_null(KEY)).withColumn(
            "is_deleted", expr(IS_DELETE)
        )
        orders.merge(flagged_df, UPSERT_IF_LATER_IN_FILE_ORDER)
    return orders.read().where("NOT is_deleted").drop("is_deleted", *LINE_ID)


def merge_null_safe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes, then replay them. Null-safe key matching makes the replay idempotent."""
    feed = OrderFeed(spark, data_dir)
    orders = OrderLake(spark).create_orders(feed.opening_orders())
    rule = upsert(KEY, FILE_ORDER, null_safe=True)
    with staged(
        rule.source_rows(feed.changes()).select(*KEY, *VALUE_COLUMNS)
    ) as latest_df:
        for _ in ("first", "replay"):
            orders.merge(latest_df, replace(rule, using=None))
    return orders.read()


def merge_insert_only(
    spark: SparkSession, data_dir: str, runs: Schedule = TWO_RUNS
) -> DataFrame:
    """Insert new order lines without rewriting existing rows."""
    feed = OrderFeed(spark, data_dir)
    orders = OrderLake(spark).create_orders(feed.opening_orders())
    for batch_df in feed.deliveries(runs):
        orders.merge(batch_df.where(all_not_null(KEY)), insert_new(KEY, FILE_ORDER))
    return orders.read()


def merge_full_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the target with the source, removing order lines deleted or missing in the source."""
    feed = OrderFeed(spark, data_dir)
    orders = OrderLake(spark).create_orders(feed.opening_orders(), partition_by=[STATE])
    rule = upsert(KEY, TABLE_ORDER, delete_when=IS_DELETE, delete_missing=True)
    orders.merge(feed.source_table().read().where(all_not_null(KEY)), rule)
    return orders.read()


def merge_change_feed(
    spark: SparkSession, data_dir: str, runs: Schedule = TWO_RUNS
) -> DataFrame:
    """Return each run's change feed: inserted rows and the before and after images of updates."""
    feed = OrderFeed(spark, data_dir)
    orders = OrderLake(spark).create_orders(feed.opening_orders(), change_feed=True)
    for batch_df in feed.deliveries(runs):
        orders.merge(batch_df, UPSERT_LATEST)
    changes_df = orders.read_changes(after=0, upto=orders.current_snapshot())
    return changes_df.selectExpr(
        "int(commit_version) AS run_no", "change_type", *KEY, *VALUE_COLUMNS
    )


def incremental_summary_refresh(
    spark: SparkSession, data_dir: str, runs: Schedule = THREE_RUNS
) -> DataFrame:
    """Return order line counts and units by state and category.

    The summary is refreshed incrementally from each run's change feed.
    """
    feed = OrderFeed(spark, data_dir)
    summary = order_summary(OrderLake(spark), feed.opening_orders())
    for run_no, batch_df in enumerate(feed.deliveries(runs), start=1):
        merge_and_refresh(summary, batch_df, run_no)
    return summary.table.read()


def order_summary(lake: OrderLake, initial_df: DataFrame) -> SummaryTable:
    """Create the orders table with a change feed, and its summary by state and category."""
    summary = SummaryTable(
        source=lake.create_orders(initial_df, change_feed=True),
        table=lake.table("order_summary"),
        group_by=[STATE, "category"],
        count_as="order_lines",
        sums={"units": "quantity"},
    )
    summary.refresh()
    return summary


def merge_and_refresh(summary: SummaryTable, batch_df: DataFrame, run_no: int) -> None:
    """Merge one batch and refresh the summary.

    The orders table records ``run_no``, so replaying a run is a no-op.
    """
    MicroBatch(batch_df, "summary runs", run_no).merge(
        summary.source, batch_df, UPSERT_LATEST
    )
    summary.refresh()


def merge_version_history(
    spark: SparkSession, data_dir: str, runs: Schedule = TWO_RUNS
) -> DataFrame:
    """Build an SCD Type 2 history from scratch, with a validity period per order line version."""
    lake = OrderLake(spark)
    history = VersionHistory(
        versions=lake.table("order_versions"),
        journal=lake.table("order_journal"),
        keys=KEY,
        time=CHANGE_TIME,
        tie_breakers=LINE_ID,
        values=VALUE_COLUMNS,
        delete_when=IS_DELETE,
        key_range=f"invoiceid div {INVOICES_PER_JOURNAL_PARTITION}",
    )
    for batch_df in OrderFeed(spark, data_dir).deliveries(runs):
        history.apply(batch_df)
    return history.versions.read()
