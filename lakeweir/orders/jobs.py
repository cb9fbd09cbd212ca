"""Order loads that run as checkpointed jobs. Job specs, where used, come from ``conf/jobs``."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, max_by, min_by, struct

from lakeweir.functions.columns import all_not_null
from lakeweir.operators.merge import upsert
from lakeweir.orders.feed import (
    FILE_ORDER,
    IS_DELETE,
    KEY,
    LINE_ID,
    MARCH_11,
    MARCH_21,
    THREE_RUNS,
    TWO_RUNS,
    OrderFeed,
    Schedule,
    is_at_or_before,
)
from lakeweir.orders.lake import OrderLake, load_conf_schema, read_target
from lakeweir.plans.job import Job, Target
from lakeweir.sinks.definition import TableDefinition
from lakeweir.sources.archive import ArchiveStore
from lakeweir.sources.files import FileSource
from lakeweir.sources.ledger import LAST_PROCESSED_TIME_KEY
from lakeweir.sources.tables import LAST_PROCESSED_SNAPSHOT_KEY
from lakeweir.workspace import materialize


def table_merge_job(
    spark: SparkSession, data_dir: str, runs: Schedule = TWO_RUNS
) -> DataFrame:
    """Upsert the source table into a new order table: a full load, then newly appended rows."""
    source = OrderFeed(spark, data_dir).source_table()
    lake = OrderLake(spark)
    for run_time in runs:
        job = lake.job("table_merge", sources={"bronze_orders": source.as_of(run_time)})
        job.run()
    job.run()
    return read_target(job)


def table_append_job(
    spark: SparkSession, data_dir: str, runs: Schedule = TWO_RUNS
) -> DataFrame:
    """Copy the source table to an archive: a full load, then newly appended rows on each run."""
    source = OrderFeed(spark, data_dir).source_table()
    lake = OrderLake(spark)
    for run_no, run_time in enumerate(runs, start=1):
        sources = {"bronze_orders": source.as_of(run_time)}
        job = lake.job("table_archive", sources=sources, run_no=run_no)
        job.run()
    return read_target(job)


def table_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and overwrite the invoice summary from the source table's current snapshot.

    The job runs in full mode, so it reads the table even though its checkpoint is up to date.
    """
    source = OrderFeed(spark, data_dir).source_table()
    job = OrderLake(spark).job("invoice_summary", sources={"bronze_orders": source})
    job.checkpoint.save({LAST_PROCESSED_SNAPSHOT_KEY: source.current_snapshot()})
    job.run()
    return read_target(job)


def parquet_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the order table from all Parquet change files, keeping only active order lines.

    The job runs in full mode, so it reads the files even though they all predate its checkpoint.
    """
    feed = OrderFeed(spark, data_dir)
    lake = OrderLake(spark)
    orders = lake.create_orders(feed.opening_orders())
    lake.checkpoint("parquet_rebuild").save(
        {LAST_PROCESSED_TIME_KEY: datetime.now(UTC).timestamp()}
    )
    lake.job("parquet_rebuild", parquet_landing=feed.path("order_changes")).run()
    return orders.read()


def source_preview_job(
    spark: SparkSession, data_dir: str, since: datetime = MARCH_21
) -> DataFrame:
    """Resume a job with no target from a saved checkpoint, and preview its first 20 records."""
    store = OrderFeed(spark, data_dir).change_files()
    job = OrderLake(spark).job("parquet_preview", archive=store)
    job.checkpoint.save(
        {LAST_PROCESSED_TIME_KEY: since.replace(tzinfo=UTC).timestamp()}
    )
    run = job.run()
    return run.preview(order_by=LINE_ID) if run else store.content.limit(0)


def late_file_ledger_job(
    spark: SparkSession, data_dir: str, runs: Schedule = THREE_RUNS
) -> DataFrame:
    """Append files as they land, regardless of modification time, and return the job's ledger."""
    store = OrderFeed(spark, data_dir).change_files()
    lake = OrderLake(spark)
    for run_time in runs:
        job = _build_append_job(
            lake, store.where(is_at_or_before("landed_at", run_time))
        )
        job.run()
    job.run()
    return _get_loaded_files(job).select(
        "file_id", "file_path", "modified_at", "run_no", "records"
    )


def backlog_catch_up_job(
    spark: SparkSession, data_dir: str, target_runs: int = 10
) -> DataFrame:
    """Append a backlog, oldest files first, and return per-run statistics.

    Each run has a byte budget of ``1 / target_runs`` of the backlog's total size.
    """
    feed = OrderFeed(spark, data_dir)
    non_empty_file_ids = feed.changes().select("file_id").distinct()
    backlog = materialize(feed.inventory().join(non_empty_file_ids, "file_id", "semi"))
    total_bytes = backlog.agg(F.sum("size_bytes")).first()[0] or 0
    bytes_per_run = (total_bytes + target_runs - 1) // target_runs

    job = _build_append_job(
        OrderLake(spark), ArchiveStore(backlog, feed.changes()), budget=bytes_per_run
    )
    job.catch_up()
    sort_key = struct("modified_at", "file_id")
    return (
        _get_loaded_files(job)
        .groupBy("run_no")
        .agg(
            min_by("file_id", sort_key).alias("first_file_id"),
            max_by("file_id", sort_key).alias("last_file_id"),
            count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.sum("records").alias("records"),
        )
    )


def uncommitted_trial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load between regular runs, and show that the next run reads the same files.

    Four runs share a checkpoint; the second writes to a trial table and does not commit the
    checkpoint. The result has each run's input counts and both tables' row counts after that run.
    """
    store = OrderFeed(spark, data_dir).change_files()
    lake = OrderLake(spark)
    initial_store, trial_store = (
        store.where(is_at_or_before("modified_at", run_time))
        for run_time in (MARCH_11, MARCH_21)
    )
    trial_job = replace(
        _build_append_job(lake, trial_store, "trial_changes"), commit_checkpoint=False
    )
    main_job = _build_append_job(lake, store)

    metrics = []
    for run_no, job in enumerate(
        [_build_append_job(lake, initial_store), trial_job, main_job, main_job], start=1
    ):
        run = job.run()
        batch = run.rows if run else store.content.limit(0)
        run_no_column = lit(run_no).alias("run_no")
        file_count = count_distinct("file_id")
        row_count = count("*")
        metrics += [
            batch.agg(
                run_no_column,
                file_count.alias("files_read"),
                row_count.alias("records_read"),
            ),
            read_target(main_job).agg(run_no_column, row_count.alias("main_rows")),
            read_target(trial_job).agg(run_no_column, row_count.alias("trial_rows")),
        ]
    report = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metrics)
    return report.groupBy("run_no").agg(
        *[F.max(name).alias(name) for name in report.columns[1:]]
    )


def schema_evolution_job(
    spark: SparkSession, data_dir: str, since: datetime = MARCH_11
) -> DataFrame:
    """Start loading the coupon column found in some files by adding it to the table's schema file.

    The second run evolves the order table's schema in place. Order lines that it does not update
    have a null coupon.
    """
    files = OrderFeed(spark, data_dir).csv_files()
    lake = OrderLake(spark)
    for run_time, table_schema in [(since, "order_line"), (None, "coupon_order_line")]:
        archive = files.where(is_at_or_before("modified_at", run_time))
        job = lake.job("csv_evolving_merge", archive=archive, table_schema=table_schema)
        job.run()
    return read_target(job)


def change_feed_replica_job(
    spark: SparkSession, data_dir: str, runs: Schedule = THREE_RUNS
) -> DataFrame:
    """Sync a replica of an order table from its change feed, and return the replica.

    An append-only reader would miss every update and delete. This job copies the table after its
    first merge, then catches up on all remaining merges in a single run.
    """
    feed = OrderFeed(spark, data_dir)
    lake = OrderLake(spark)
    definition = TableDefinition(
        load_conf_schema("order_line").columns, change_feed=True
    )
    orders = lake.table("orders").create(definition)
    for run_no, batch in enumerate(feed.deliveries(runs), start=1):
        orders.merge(
            batch.where(all_not_null(KEY)),
            upsert(KEY, FILE_ORDER, delete_when=IS_DELETE),
        )
        if run_no in (1, len(runs)):
            lake.job("replicate_orders").run()
    return lake.table("replica").read()


def _build_append_job(
    lake: OrderLake,
    store: ArchiveStore,
    table_name: str = "changes",
    budget: int | None = None,
) -> Job:
    checkpoint = lake.checkpoint("append_changes")
    target = Target(
        lake.table(table_name), definition=TableDefinition(store.content.schema)
    )
    return Job(FileSource(store, checkpoint.ledger_folder, budget), checkpoint, target)


def _get_loaded_files(job: Job) -> DataFrame:
    """Return the ledger's files that have rows in the target, with the row count as ``records``."""
    record_counts = read_target(job).groupBy("file_id").agg(count("*").alias("records"))
    return job.source.files_read(job.checkpoint.load()).join(record_counts, "file_id")
