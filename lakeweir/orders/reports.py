"""Read-only reports on the change records and the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeweir.functions.times import seconds_between
from lakeweir.operators import audits, compare, profiling
from lakeweir.operators.latest import latest_per_key
from lakeweir.orders.feed import (
    CHANGE_TIME,
    FILE_ORDER,
    KEY,
    STATE,
    VALUE_COLUMNS,
    OrderFeed,
)


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge of all changes, returning the action and changed columns per order line."""
    feed = OrderFeed(spark, data_dir)
    latest_df = latest_per_key(feed.changes(), KEY, FILE_ORDER)
    return compare.preview_upsert(latest_df, feed.opening_orders(), KEY)


def merge_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read, matched and inserted counts and the target row count per daily merge."""
    feed = OrderFeed(spark, data_dir)
    return audits.daily_merge_metrics(
        feed.changes(), _get_run_dates(feed), feed.opening_orders(), KEY
    )


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that differ between the source table and the orders table."""
    feed = OrderFeed(spark, data_dir)
    return compare.reconcile(feed.live_source_rows(), feed.opening_orders(), KEY)


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that daily merges leave stale because changes arrived out of order."""
    feed = OrderFeed(spark, data_dir)
    daily_changes_df = feed.changes().join(_get_run_dates(feed), "file_id")
    return audits.find_stale_overwrites(daily_changes_df, KEY, CHANGE_TIME)


def tied_changes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with conflicting records tied on the latest change timestamp."""
    return audits.find_tied_changes(
        OrderFeed(spark, data_dir).changes(), KEY, CHANGE_TIME, VALUE_COLUMNS
    )


def target_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the orders table, plus null keys that a merge cannot match."""
    return audits.find_duplicate_keys(OrderFeed(spark, data_dir).opening_orders(), KEY)


def approx_keys_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed keys per state, to help choose a table type."""
    return profiling.estimate_distinct_keys(
        OrderFeed(spark, data_dir).changes(), KEY, [STATE]
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival lag percentiles in seconds.

    Useful for choosing run intervals and late-data thresholds.
    """
    feed = OrderFeed(spark, data_dir)
    landing_times_df = feed.inventory().selectExpr(
        "file_id", "landed_at", "date(landed_at) AS landed_date"
    )
    lag_seconds = seconds_between(col(CHANGE_TIME), col("landed_at"))
    changes_df = feed.changes().join(landing_times_df, "file_id")
    return profiling.estimate_percentiles(
        changes_df, ["landed_date"], lag_seconds, "lag", [50, 95, 99]
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: order lines that each account for at least 0.1% of all changes."""
    return profiling.find_hot_keys(OrderFeed(spark, data_dir).changes(), KEY)


def _get_run_dates(feed: OrderFeed) -> DataFrame:
    return feed.inventory().selectExpr("file_id", "date(modified_at) AS run_date")
