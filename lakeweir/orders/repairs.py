"""Repairs for the data quality issues that the audits find in the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeweir.functions.columns import all_not_null
from lakeweir.operators.audits import find_duplicate_keys
from lakeweir.operators.bounded import inline_or_materialize
from lakeweir.operators.file_audits import find_missed_files
from lakeweir.orders.feed import KEY, LINE_ID, OrderFeed
from lakeweir.orders.lake import OrderLake
from lakeweir.orders.merges import UPSERT_IF_LATER_IN_FILE_ORDER
from lakeweir.workspace import staged


def backfill_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the change files the legacy job skipped into a table loaded from all other files.

    Backfilled changes overwrite an order line only if it has no newer change, so the result is
    the same as if no file had been missed.
    """
    feed = OrderFeed(spark, data_dir)
    orders = OrderLake(spark).create_orders(feed.versioned_opening_orders())
    missed_files_df = inline_or_materialize(
        find_missed_files(feed.inventory(), feed.table("job_runs")).select("file_id")
    )
    (changes_df,) = feed.deliveries([None], feed.changes().where(all_not_null(KEY)))
    orders.merge(
        changes_df.join(missed_files_df, "file_id", "anti"),
        UPSERT_IF_LATER_IN_FILE_ORDER,
    )
    orders.merge(
        changes_df.join(missed_files_df, "file_id", "semi"),
        UPSERT_IF_LATER_IN_FILE_ORDER,
    )
    return orders.read().drop(*LINE_ID)


def repair_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines whose rows are all exact duplicates.

    Only the affected keys are rewritten. Conflicting rows and rows with null keys are left
    unchanged, because there is no way to determine which one is correct.
    """
    orders = OrderLake(spark).create_orders(OrderFeed(spark, data_dir).opening_orders())
    orders_df = orders.read()
    with staged(
        find_duplicate_keys(orders_df, KEY).where("finding = 'repeated'").select(*KEY)
    ) as duplicate_keys_df:
        orders.overwrite_keys(
            duplicate_keys_df, orders.read_keys(duplicate_keys_df).distinct()
        )
    return orders.read()
