"""Partition maintenance for the orders table."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, lit, year

from lakeweir.functions.text import parse_strictly
from lakeweir.operators.latest import latest_per_key
from lakeweir.orders.feed import (
    FILE_ORDER,
    IS_DELETE,
    KEY,
    STATE,
    THREE_RUNS,
    VALUE_COLUMNS,
    OrderFeed,
    Schedule,
)
from lakeweir.orders.lake import OrderLake

# Order lines have a one-year retention period, measured back from March 2025.
RETENTION_START = date(2024, 3, 1)


def overwrite_partitions(
    spark: SparkSession, data_dir: str, region: str | None = None
) -> DataFrame:
    """Overwrite only the state partitions in one sales region (default: the first by name)."""
    feed = OrderFeed(spark, data_dir)
    orders = OrderLake(spark).create_orders(feed.opening_orders(), partition_by=[STATE])
    regions_df = feed.table("state_regions")
    target_region = (
        regions_df.agg(F.min("sales_region")).scalar() if region is None else region
    )
    states_df = regions_df.where(col("sales_region") == target_region).select(
        col("state_code").alias(STATE)
    )
    active_df = latest_per_key(feed.changes(), KEY, FILE_ORDER).where(
        f"NOT {IS_DELETE}"
    )
    orders.overwrite_partitions(
        active_df.join(states_df, STATE, "semi").select(*KEY, *VALUE_COLUMNS)
    )
    return orders.read()


def repartition_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the orders into a zstd-compressed table partitioned by order year and shipping type."""
    orders_df = _with_order_year(OrderFeed(spark, data_dir).opening_orders())
    table_settings = {
        "partition_by": ["order_year", "shippingtype"],
        "compression": "zstd",
    }
    return OrderLake(spark).create_orders(orders_df, **table_settings).read()


def update_moves_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize state codes in place, moving the updated rows to the correct partitions."""
    initial_df = OrderFeed(spark, data_dir).opening_orders()
    orders = OrderLake(spark).create_orders(initial_df, partition_by=[STATE])
    normalized_state = f"upper(nullif(trim({STATE}), ''))"
    orders.update(
        {STATE: normalized_state}, where=f"{STATE} IS DISTINCT FROM {normalized_state}"
    )
    return orders.read()


def delete_expired_orders(
    spark: SparkSession, data_dir: str, cutoff_date: date = RETENTION_START
) -> DataFrame:
    """Delete order lines dated before ``cutoff_date`` from a table partitioned by order year.

    Earlier partitions are dropped, the cutoff year's partition is rewritten, and later ones are
    untouched. Rows without a valid order date are retained.
    """
    orders_df = _with_order_year(OrderFeed(spark, data_dir).opening_orders())
    orders = OrderLake(spark).create_orders(orders_df, partition_by=["order_year"])
    orders.delete(
        f"order_year <= {cutoff_date.year} AND orderdate < '{cutoff_date.isoformat()}'"
    )
    return orders.read()


def compact_small_files(
    spark: SparkSession, data_dir: str, runs: Schedule = THREE_RUNS
) -> DataFrame:
    """Compact the small files that appends create in each state partition.

    Return row and file counts per state, ``before`` and ``after`` compaction.
    """
    feed = OrderFeed(spark, data_dir)
    orders = OrderLake(spark).create_orders(feed.opening_orders(), partition_by=[STATE])
    for batch_df in feed.deliveries(runs):
        orders.append(batch_df.select(*KEY, *VALUE_COLUMNS))
    versions = {
        "before": orders.current_snapshot(),
        "after": orders.compact_small_files(),
    }
    file_col = input_file_name().alias("file")
    stage_dfs = [
        orders.read(version).select(lit(stage).alias("stage"), STATE, file_col)
        for stage, version in versions.items()
    ]
    rows_per_file_df = (
        reduce(DataFrame.unionByName, stage_dfs).groupBy("stage", STATE, "file").count()
    )
    return rows_per_file_df.groupBy("stage", STATE).agg(
        F.sum("count").alias("row_count"), count("*").alias("files")
    )


def _with_order_year(orders_df: DataFrame) -> DataFrame:
    return orders_df.withColumn(
        "order_year", year(parse_strictly(col("orderdate"), "date"))
    )
