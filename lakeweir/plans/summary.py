"""Incrementally maintain grouped counts and sums from a table's changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lakeweir import storage
from lakeweir.functions.columns import quote, quote_identifiers, build_join_condition
from lakeweir.operators.merge import DELETE, INSERT, UPDATE, Clause, Merge
from lakeweir.operators.outcomes import AFTER
from lakeweir.sinks.commits import WriterProgress
from lakeweir.sinks.definition import MERGE_ON_READ, TableDefinition
from lakeweir.sinks.table import Table


@dataclass(frozen=True)
class SummaryTable:
    """An aggregate ``table`` with a row count and sums for each group in a ``source`` table.

    The last processed source version is committed atomically with the aggregates, so no change
    is counted twice. Enable the change feed on the source to keep refreshes cheap.

    :param sums: maps each summary column to the source column to sum, treating nulls as 0. Use
        integer or decimal columns: subtracting a floating-point value from a sum is inexact.
    """

    source: Table
    table: Table
    group_by: Sequence[str]
    count_as: str
    sums: Mapping[str, str]

    def refresh(self) -> bool:
        """Update the summary to the latest source version. Return False if already up to date."""
        writer_id = storage.qualify_path(self.source.spark, self.source.path)
        last_version = self.table.receipt(writer_id)
        current_version = self.source.current_snapshot()
        if last_version == current_version:
            return False
        progress = WriterProgress(writer_id, current_version, replaces=last_version)
        if last_version is None:
            totals_df = self._totals(self.source.read(current_version), lit(1))
            definition = TableDefinition(totals_df.schema, table_type=MERGE_ON_READ)
            self.table.create_if_missing(definition).overwrite(totals_df, progress)
        else:
            sign = when(col("change_type").isin(INSERT, AFTER), 1).otherwise(-1)
            deltas_df = self._totals(
                self.source.read_changes(last_version, current_version), sign
            )
            self.table.merge(deltas_df, self._addition(), progress)
        return True

    def _totals(self, df: DataFrame, sign: Column) -> DataFrame:
        weight = sign.cast("bigint")
        sums = [
            coalesce(F.sum(weight * col(quote(column))), lit(0)).alias(name)
            for name, column in self.sums.items()
        ]
        return df.groupBy(*quote_identifiers(self.group_by)).agg(
            F.sum(weight).alias(self.count_as), *sums
        )

    def _addition(self) -> Merge:
        assignments = {
            name: f"target.{quote(name)} + source.{quote(name)}"
            for name in [self.count_as, *self.sums]
        }
        is_empty_group = f"{assignments[self.count_as]} = 0"
        return Merge(
            on=build_join_condition("target", "source", self.group_by, null_safe=True),
            matched=[
                Clause(DELETE, condition=is_empty_group),
                Clause(UPDATE, assignments),
            ],
            not_matched=[
                Clause(INSERT, condition=f"source.{quote(self.count_as)} > 0")
            ],
            unique_source=True,
        )
