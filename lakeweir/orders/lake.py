"""Data lake environment for the order jobs: landing directories, checkpoints and tables."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lakeweir.functions.columns import sql_string_literal
from lakeweir.functions.paths import LANDING_SCHEMES, get_scheme
from lakeweir.operators.bounded import create_empty_df
from lakeweir.orders.feed import STATE
from lakeweir.plans.builder import build_job
from lakeweir.plans.checkpoint import Checkpoint
from lakeweir.plans.job import Job
from lakeweir.plans.spec import JobSpec
from lakeweir.schemas.avro import DeclaredSchema
from lakeweir.sinks.definition import MERGE_ON_READ, TableDefinition
from lakeweir.sinks.table import Table
from lakeweir.sinks.warehouse import Warehouse
from lakeweir.sources.archive import ArchiveStore
from lakeweir.sources.tables import VersionedTable
from lakeweir.workspace import new_temp_path

CONF = Path(__file__).resolve().parent / "conf"
DATABASE = "lake.trade"


def load_conf_schema(name: str) -> DeclaredSchema:
    """Load and parse an Avro schema from ``conf/schemas``."""
    return DeclaredSchema.parse((CONF / "schemas" / f"{name}.avsc").read_text("utf-8"))


def load_conf_sql(name: str) -> str:
    """Load a SQL statement from ``conf/sql``."""
    return (CONF / "sql" / f"{name}.sql").read_text("utf-8")


class OrderLake:
    """A data lake under ``root``, which defaults to a new temporary path on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_temp_path(spark, "orders")
        self.csv_landing = f"{self.root}/landing/csv"
        self.parquet_landing = f"{self.root}/landing/parquet"
        self.state = f"{self.root}/state"

    def warehouse(
        self, sources: Mapping[str, VersionedTable] | None = None
    ) -> Warehouse:
        """Return a warehouse with the lake's tables and any external source tables."""
        external_tables = {
            f"{DATABASE}.{name}": table for name, table in (sources or {}).items()
        }
        return Warehouse(self.spark, f"{self.root}/tables", external_tables)

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return self.warehouse().folder_table(f"{DATABASE}.{name}")

    @contextmanager
    def session_database(self) -> Iterator[str]:
        """Create a temporary session catalog database under the lake root and drop it on exit."""
        name = f"trade_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE DATABASE {name} LOCATION {sql_string_literal(f'{self.root}/{name}')}"
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP DATABASE {name} CASCADE")

    def checkpoint(self, job_name: str) -> Checkpoint:
        """Return the checkpoint for the named job."""
        return Checkpoint(self.spark, f"{self.state}/{job_name}.json")

    def create_orders(self, rows: DataFrame, **settings: Any) -> Table:
        """Create the orders table from its initial rows and ``TableDefinition`` settings.

        Unpartitioned tables default to merge-on-read, because copy-on-write would rewrite the
        entire table on every merge.
        """
        if not settings.get("partition_by"):
            settings.setdefault("table_type", MERGE_ON_READ)
        return self.table("orders").create(
            TableDefinition(rows.schema, **settings), rows
        )

    def job(
        self,
        name: str,
        *,
        archive: ArchiveStore | None = None,
        sources: Mapping[str, VersionedTable] | None = None,
        **variables: Any,
    ) -> Job:
        """Build a job from :meth:`spec`. If given, ``archive`` replaces its landing directory."""
        return build_job(self.spec(name, **variables), self.warehouse(sources), archive)

    def spec(self, name: str, **variables: Any) -> JobSpec:
        """Load a job spec from ``conf/jobs`` and substitute its ``${variables}``."""
        values = {
            "conf": f"file://{CONF}",
            "csv_landing": self.csv_landing,
            "parquet_landing": self.parquet_landing,
            "state": self.state,
            **variables,
        }
        template = json.loads((CONF / "jobs" / f"{name}.json").read_text("utf-8"))
        spec_json = json.dumps(_substitute_variables(template, values))
        configured_schemes = [
            get_scheme(values[key]) for key in ("csv_landing", "parquet_landing")
        ]
        return JobSpec.parse(spec_json, (*LANDING_SCHEMES, *configured_schemes))


def read_target(job: Job) -> DataFrame:
    """Read a job's target table, or return an empty DataFrame if it does not exist yet."""
    table = job.target.table
    return (
        table.read()
        if table.exists()
        else create_empty_df(table.spark, job.target.definition.schema)
    )


def aggregate_by_state(orders_df: DataFrame, stage: str) -> DataFrame:
    """Return the row count and total units per state, labelled with ``stage``."""
    totals_df = orders_df.groupBy(STATE).agg(
        count("*").alias("row_count"), F.sum("quantity").alias("units")
    )
    return totals_df.select(lit(stage).alias("stage"), "*")


def _substitute_variables(setting: Any, values: Mapping[str, Any]) -> Any:
    """Recursively substitute the variables in a spec.

    A setting that consists of a single placeholder can resolve to any JSON type.
    """
    if isinstance(setting, dict):
        return {
            key: _substitute_variables(child, values) for key, child in setting.items()
        }
    if not isinstance(setting, str):
        return setting
    if full_match := re.fullmatch(r"\$\{(\w+)\}", setting):
        return values[full_match[1]]
    return Template(setting).substitute(values)
