"""Incremental loads of change records into tables, on plain Apache Spark."""

from lakeweir.errors import LoadError
from lakeweir.operators.latest import latest_per_key
from lakeweir.operators.merge import Clause, Merge, insert_new, upsert
from lakeweir.operators.outcomes import merge_rows
from lakeweir.plans.builder import build_job, run_spec
from lakeweir.plans.job import Job, Target
from lakeweir.plans.spec import JobSpec
from lakeweir.sinks.definition import TableDefinition
from lakeweir.sinks.table import Table
from lakeweir.sinks.warehouse import Warehouse

__all__ = [
    "Clause",
    "Job",
    "JobSpec",
    "LoadError",
    "Merge",
    "Table",
    "TableDefinition",
    "Target",
    "Warehouse",
    "build_job",
    "insert_new",
    "latest_per_key",
    "merge_rows",
    "run_spec",
    "upsert",
]
