"""Quarantine table for input lines rejected by a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeweir.functions.columns import build_join_condition
from lakeweir.operators.merge import INSERT, Clause, Merge
from lakeweir.sinks.definition import TableDefinition
from lakeweir.sinks.table import Table

_INSERT_NEW_LINES = Merge(
    on=build_join_condition("target", "source", ["file_id", "line_no", "line_text"]),
    not_matched=[Clause(INSERT)],
)


def quarantine(table: Table, rejected_df: DataFrame) -> None:
    """Write rejected lines to a quarantine table, creating it if needed.

    The write is idempotent: lines already in the table are skipped, so retrying a failed run
    does not create duplicates.
    """
    if table.exists():
        table.merge(rejected_df, _INSERT_NEW_LINES)
    else:
        table.create_if_missing(TableDefinition(rejected_df.schema)).append(rejected_df)
