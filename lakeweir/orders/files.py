"""Read, validate and audit the files in the order system's landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lakeweir.operators.file_audits import find_missed_files, find_duplicate_files
from lakeweir.orders.feed import OrderFeed
from lakeweir.orders.lake import OrderLake, load_conf_schema
from lakeweir.sinks.export import export_delimited
from lakeweir.sinks.quarantine import quarantine
from lakeweir.sources import delimited
from lakeweir.sources.archive import filter_files_by_prefix

RAW_FOLDER = "s3a://landing.example/raw/"


def list_landing_files(
    spark: SparkSession, data_dir: str, folder: str = RAW_FOLDER
) -> DataFrame:
    """Recursively list the data files in a landing folder, with the paths a job would read."""
    files = filter_files_by_prefix(
        OrderFeed(spark, data_dir).inventory(), folder, protocol="s3a"
    )
    return files.select("file_id", "read_path", "size_bytes", "modified_at")


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file using its own header, handling added, dropped and reordered columns."""
    columns = load_conf_schema("coupon_change_record").columns
    return delimited.parse_by_header(OrderFeed(spark, data_dir).csv_lines(), columns)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift from the declared schema, which would misalign a positional read."""
    expected_columns = load_conf_schema("change_record").columns.names
    return delimited.detect_header_drift(
        OrderFeed(spark, data_dir).csv_lines(), expected_columns
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each tab-separated file from its values."""
    return delimited.infer_types(OrderFeed(spark, data_dir).csv_lines())


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that fail schema validation, recording the reason and the invalid field."""
    columns = load_conf_schema("change_record").columns
    _, rejected_df = delimited.validate_lines(
        OrderFeed(spark, data_dir).csv_lines(), columns
    )
    table = OrderLake(spark).table("quarantine")
    quarantine(table, rejected_df)
    return table.read()


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover loadable records from rejected lines that are valid under their own file's header.

    These lines come from files with an added column, which positional validation has to reject.
    """
    lines = OrderFeed(spark, data_dir).csv_lines()
    columns = load_conf_schema("change_record").columns
    _, rejected_df = delimited.validate_lines(lines, columns)
    return delimited.recover_by_header(rejected_df, lines, columns)


def csv_options_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all changes as quoted, semicolon-separated files, and read them back with a job."""
    lake = OrderLake(spark)
    options = export_delimited(
        OrderFeed(spark, data_dir).changes(), lake.csv_landing, sep=";"
    )
    return lake.job("dialect_preview", csv_options=options).run().rows


def missed_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the change files the legacy job permanently skipped, with their lost record counts."""
    feed = OrderFeed(spark, data_dir)
    record_counts = (
        feed.changes().groupBy("file_id").agg(count("*").alias("lost_records"))
    )
    return find_missed_files(feed.inventory(), feed.table("job_runs")).join(
        record_counts, "file_id"
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tab-separated files that duplicate an earlier file under a new name."""
    feed = OrderFeed(spark, data_dir)
    return find_duplicate_files(feed.csv_lines(), feed.inventory())
