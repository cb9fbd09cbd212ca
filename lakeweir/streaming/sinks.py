"""Micro-batch sinks for change data streams.

Changes can arrive arbitrarily late, so no watermark could bound a state store. These sinks keep
their state in the target tables instead, where it is on shared storage, is queryable, and can grow
without exhausting executor memory. Results are independent of micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when
from pyspark.sql.types import StructType

from lakeweir.functions.columns import (
    all_not_null,
    quote,
    quote_identifiers,
    build_join_condition,
)
from lakeweir.operators.bounded import collect_if_small
from lakeweir.operators.merge import INSERT, UPDATE, Clause, Merge, upsert
from lakeweir.sinks.definition import MERGE_ON_READ, TableDefinition
from lakeweir.sinks.table import Table
from lakeweir.sources.delimited import TAB, validate_lines
from lakeweir.streaming.runner import MicroBatch
from lakeweir.workspace import staged


@dataclass(frozen=True)
class UpsertSink:
    """Upserts the latest record for each key, dropping records with a null in any key column.

    The table must include the ``order_by`` columns so that a late-arriving change can be detected
    as older than the stored record. A missing table is created with the stream's schema.
    """

    table: Table
    keys: Sequence[str]
    order_by: Sequence[str]

    def __call__(self, batch: MicroBatch) -> None:
        rule = upsert(self.keys, self.order_by, only_if_newer=self.order_by)
        valid_df = batch.rows.where(all_not_null(self.keys))
        batch.merge(_ensure_table(self.table, valid_df), valid_df, rule)


@dataclass(frozen=True)
class ValidatedLinesSink:
    """Validates delimited lines, appending valid records to a table and quarantining the rest."""

    records: Table
    quarantine: Table
    schema: StructType
    sep: str = TAB

    def __call__(self, batch: MicroBatch) -> None:
        valid_df, rejected_df = validate_lines(batch.rows, self.schema, self.sep)
        batch.append(_ensure_table(self.quarantine, rejected_df), rejected_df)
        batch.append(_ensure_table(self.records, valid_df), valid_df)


@dataclass(frozen=True)
class DeduplicatingLogSink:
    """Appends distinct records, dropping duplicates no matter how late they arrive.

    The log is partitioned by ``change_date``, derived from the ``time`` column. Duplicates share
    the same date, so a batch is only compared against the partitions for the dates it contains.
    """

    table: Table
    time: str

    def __call__(self, batch: MicroBatch) -> None:
        df = batch.rows.withColumn("change_date", col(quote(self.time)).cast("date"))
        self.table.create_if_missing(TableDefinition(df.schema, ["change_date"]))
        is_duplicate = build_join_condition(
            "target", "source", batch.rows.columns, null_safe=True
        )
        has_rows = bool(self.table.log.read().data)
        if has_rows and (
            dates := collect_if_small(df.select("change_date").distinct().dropna())
        ):
            date_literals = ", ".join(f"DATE '{date}'" for (date,) in dates)
            is_duplicate += f" AND (target.change_date IS NULL OR target.change_date IN ({date_literals}))"
        rule = Merge(
            on=is_duplicate, not_matched=[Clause(INSERT)], using=DataFrame.distinct
        )
        batch.merge(self.table, df, rule)


@dataclass(frozen=True)
class IncrementalAggregateSink:
    """Aggregates each batch and merges the partial aggregates into the target table.

    :param aggregate: reduces a batch to one row per value of ``keys``, including null keys.
    :param combine: maps each non-key column to a SQL expression that combines the stored
        ``target`` row with the batch's ``source`` row.
    """

    table: Table
    keys: Sequence[str]
    aggregate: Callable[[DataFrame], DataFrame]
    combine: Mapping[str, str]

    def __call__(self, batch: MicroBatch) -> None:
        rule = Merge(
            on=build_join_condition("target", "source", self.keys, null_safe=True),
            matched=[Clause(UPDATE, self.combine)],
            not_matched=[Clause(INSERT)],
            unique_source=True,
        )
        partial_agg_df = self.aggregate(batch.rows)
        batch.merge(_ensure_table(self.table, partial_agg_df), partial_agg_df, rule)


@dataclass(frozen=True)
class LiveTotalsSink:
    """Maintains totals over each key's latest record, if active, grouped by part of the key.

    Deletes remain in ``latest`` as tombstones so that an older record cannot reinsert the key.
    Totals for the groups affected by a batch are recomputed, because subtracting superseded values
    from a floating-point sum would leave rounding errors. Groups with no active records are deleted.

    :param is_live: SQL predicate that selects the active records to include in the totals.
    :param sums: maps each output column to the SQL expression to sum; nulls count as 0.
    """

    latest: UpsertSink
    totals: Table
    group_by: Sequence[str]
    is_live: str
    count_as: str
    sums: Mapping[str, str]

    def __call__(self, batch: MicroBatch) -> None:
        self.latest(batch)
        is_live = expr(self.is_live)
        sum_columns = [
            coalesce(F.sum(when(is_live, expr(value_sql))), lit(0)).alias(name)
            for name, value_sql in self.sums.items()
        ]
        rule = upsert(self.group_by, delete_when=f"source.{quote(self.count_as)} = 0")
        with staged(
            batch.rows.select(*quote_identifiers(self.group_by)).distinct()
        ) as affected_groups_df:
            totals_df = (
                self.latest.table.read_keys(affected_groups_df)
                .groupBy(*quote_identifiers(self.group_by))
                .agg(count_if(is_live).alias(self.count_as), *sum_columns)
            )
            batch.merge(
                _ensure_table(self.totals, totals_df),
                totals_df,
                replace(rule, unique_source=True),
            )


def _ensure_table(table: Table, df: DataFrame) -> Table:
    """Create the table if missing, as merge-on-read to limit write amplification on small batches."""
    return table.create_if_missing(TableDefinition(df.schema, table_type=MERGE_ON_READ))
