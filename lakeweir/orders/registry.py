"""Reports on the registry of job specs and schema files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeweir.orders.feed import OrderFeed
from lakeweir.plans import fleet
from lakeweir.schemas.avro import describe_schemas


def job_spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job spec's validation error or, if valid, its settings with defaults applied."""
    return fleet.validate_specs(OrderFeed(spark, data_dir).table("job_specs"))


def pending_files_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unprocessed files for each file-source job, based on its stored checkpoint."""
    feed = OrderFeed(spark, data_dir)
    return fleet.pending_files(feed.table("job_specs"), feed.inventory())


def pending_snapshots_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table job's next read mode (full, incremental, none or error) and row count."""
    feed = OrderFeed(spark, data_dir)
    return fleet.pending_snapshots(feed.table("job_specs"), feed.source_table())


def avro_schema_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names, types and nullability that each Avro schema file maps to."""
    return describe_schemas(OrderFeed(spark, data_dir).table("schema_files"))
