"""Prepare batches of order changes: schema enforcement, SQL transforms, ranking, deduplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeweir.operators.latest import latest_per_key, rank_per_key
from lakeweir.operators.transform import apply_transform
from lakeweir.orders.feed import CHANGE_TIME, FILE_ORDER, KEY, LINE_ID, OrderFeed
from lakeweir.orders.lake import load_conf_schema, load_conf_sql
from lakeweir.schemas.conform import conform, count_violations, fill_defaults


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the changes to another system's schema, counting values that cannot be cast."""
    changes = OrderFeed(spark, data_dir).changes()
    return conform(changes, load_conf_schema("gift_order").columns, keep=LINE_ID)


def fill_schema_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the changes to order lines, replacing nulls with the schema's defaults."""
    changes = OrderFeed(spark, data_dir).changes()
    return fill_defaults(changes, load_conf_schema("order_line"), keep=LINE_ID)


def schema_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values per required column in the feed and in the order table."""
    feed = OrderFeed(spark, data_dir)
    columns = load_conf_schema("order_line").columns
    reports = [
        count_violations(feed.table(name), columns).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("order_changes", "silver_orders")
    ]
    return reduce(DataFrame.unionByName, reports)


def transform_clean_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the changes to sales and normalize their values with a SQL transform."""
    return apply_transform(
        OrderFeed(spark, data_dir).changes(), load_conf_sql("clean_sales")
    )


def transform_join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each change with its sales region and tax by joining a lookup table in SQL."""
    feed = OrderFeed(spark, data_dir)
    lookups = {"state_regions": feed.table("state_regions")}
    return apply_transform(
        feed.changes(), load_conf_sql("add_region_and_tax"), tables=lookups
    )


def transform_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active order lines by state and shipping type in SQL, including subtotals."""
    return apply_transform(
        OrderFeed(spark, data_dir).changes(), load_conf_sql("shipping_totals")
    )


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the changes for each order line, latest first; a merge keeps rank 1."""
    changes = OrderFeed(spark, data_dir).changes().select(*LINE_ID, *KEY, CHANGE_TIME)
    return rank_per_key(changes, KEY, FILE_ORDER)


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each order line, which every merge uses as its source."""
    return latest_per_key(OrderFeed(spark, data_dir).changes(), KEY, FILE_ORDER)
