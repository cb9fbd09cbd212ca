"""File-based tables in Spark's session catalog, which has no native merge or snapshot support."""

from __future__ import annotations

import json
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, to_json, when
from pyspark.sql.types import StringType, StructField, StructType

from lakeweir.functions.columns import (
    all_not_null,
    quote,
    quote_identifiers,
    sql_string_literal,
)
from lakeweir.operators.merge import Merge
from lakeweir.operators.outcomes import AFTER, BEFORE, BoundMerge, get_merged_rows
from lakeweir.sessions import clone_session
from lakeweir.sinks.catalog import CatalogTable
from lakeweir.sinks.commits import WriterProgress
from lakeweir.sinks.definition import TableDefinition
from lakeweir.workspace import staged, staging

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_EXACT_COLUMN_PREFIX = "_exact_"
# Matches strings that round-trip through a partition folder name on any file system.
_SAFE_PARTITION_VALUE_PATTERN = r"\A(?!__HIVE_DEFAULT_PARTITION__)[ -~]{1,64}\z"


class SessionTable(CatalogTable):
    """A session catalog table. Merges rewrite the affected partitions.

    Spark's partition folders turn empty strings into null and cannot represent some other strings.
    Tables created by this class therefore get an ``_exact_<name>`` column per string partition
    column. Unsafe values are stored there, in the null partition, and restored by :meth:`read`.

    Writes are not atomic, so use one writer at a time. New rows are fully staged in the shared
    folder before any existing rows are removed, and the staged data is kept if the write fails.
    """

    def create_if_missing(self, definition: TableDefinition) -> SessionTable:
        """Create an empty table if it does not exist."""
        string_fields = [
            field
            for field in definition.partition_fields
            if field.dataType == StringType()
        ]
        exact_fields = [
            StructField(_EXACT_COLUMN_PREFIX + field.name, StringType())
            for field in string_fields
        ]
        schema = StructType([*definition.schema, *exact_fields])
        return super().create_if_missing(replace(definition, schema=schema))

    def read(self, snapshot: int | None = None) -> DataFrame:
        """Read the current rows. The next overwrite or merge invalidates the DataFrame."""
        return _restore_partition_values(super().read(snapshot))

    def append(self, rows: DataFrame, progress: WriterProgress | None = None) -> None:
        """Append rows, matching columns by name."""
        self._gather(self._as_stored(self._fit(rows))).write.insertInto(self.name)

    def overwrite(
        self, rows: DataFrame, progress: WriterProgress | None = None
    ) -> None:
        """Overwrite all partitions, regardless of the session's partition overwrite mode."""
        self._replace(self._gather(self._as_stored(self._fit(rows))), "static")

    def merge(
        self, batch_df: DataFrame, rule: Merge, progress: WriterProgress | None = None
    ) -> None:
        """Merge a batch using copy-on-write. Target rows that cannot match are not shuffled."""
        target_df = self.read()
        with staging() as stage:
            merge = BoundMerge(
                rule, stage(rule.source_rows(batch_df)), target_df.schema
            )
            key_filter = merge.key_filter()
            candidates_df = key_filter.passing(target_df)
            merge.check_matches(candidates_df)
            outcomes_df = stage(merge.outcomes(candidates_df))
            inserts_df = stage(merge.inserts(outcomes_df.select(f"{BEFORE}.*")))

            changed_df = outcomes_df.where("action IS NOT NULL").select(
                inline(array(BEFORE, AFTER))
            )
            affected_partitions = self._partitions_of(
                self._as_stored(changed_df.unionByName(inserts_df))
            )
            if not affected_partitions:
                return
            is_affected = self._partition().isin(sorted(affected_partitions))
            unchanged_df = key_filter.failing(
                _restore_partition_values(super().read().where(is_affected))
            )
            merged_df = self._as_stored(
                get_merged_rows(outcomes_df).unionByName(inserts_df)
            ).where(is_affected)
            output_df = self._as_stored(unchanged_df).unionByName(
                self._gather(merged_df)
            )
            empty_partitions = affected_partitions - self._partitions_of(output_df)
            self._replace(output_df, "dynamic")
        if self._partition_by:
            for partition in empty_partitions:
                self._drop(json.loads(partition))

    @cached_property
    def _partition_by(self) -> list[str]:
        return [
            c.name for c in self.spark.catalog.listColumns(self.name) if c.isPartition
        ]

    def _partition(self) -> Column:
        """Return each stored row's partition values as a JSON array."""
        values = [
            col(name).cast("string") for name in quote_identifiers(self._partition_by)
        ]
        return to_json(array(*values).cast("array<string>"))

    def _partitions_of(self, stored_df: DataFrame) -> set[str]:
        return {
            row[0] for row in stored_df.select(self._partition()).distinct().collect()
        }

    def _gather(self, stored_df: DataFrame) -> DataFrame:
        partition_columns = quote_identifiers(self._partition_by)
        return (
            stored_df.hint("rebalance", *partition_columns)
            if partition_columns
            else stored_df
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        stored_df = super().read()
        for name in _get_columns_with_exact_copy(stored_df):
            value = col(quote(name))
            is_safe = value.rlike(_SAFE_PARTITION_VALUE_PATTERN)
            columns = {
                name: when(is_safe, value),
                _EXACT_COLUMN_PREFIX + name: when(~is_safe, value),
            }
            df = df.withColumns(columns)
        return df.select(*quote_identifiers(stored_df.columns))

    def _replace(self, stored_df: DataFrame, mode: str) -> None:
        """Overwrite via a cloned session; ``insertInto`` only reads the session's overwrite mode."""
        write_session = clone_session(self.spark, {_OVERWRITE_MODE: mode})
        with staged(stored_df, reader=write_session, keep_on_error=True) as staged_df:
            staged_df.write.insertInto(self.name, overwrite=True)
        self.spark.catalog.refreshTable(self.name)

    def _drop(self, values: list[str | None]) -> None:
        literals = [
            "NULL" if value is None else sql_string_literal(value) for value in values
        ]
        spec = ", ".join(
            map("{} = {}".format, quote_identifiers(self._partition_by), literals)
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({spec})")


def _get_columns_with_exact_copy(stored_df: DataFrame) -> list[str]:
    return [
        name
        for name in stored_df.columns
        if _EXACT_COLUMN_PREFIX + name in stored_df.columns
    ]


def _restore_partition_values(stored_df: DataFrame) -> DataFrame:
    """Restore the original partition values from the ``_exact_`` columns.

    Null partitions are scanned separately so that partition pruning still applies to the rest.
    """
    if not (names := _get_columns_with_exact_copy(stored_df)):
        return stored_df
    values = {
        name: coalesce(quote(name), quote(_EXACT_COLUMN_PREFIX + name))
        for name in names
    }
    restored_df = stored_df.where(~all_not_null(names)).withColumns(values)
    df = stored_df.where(all_not_null(names)).unionByName(restored_df)
    return df.drop(*(_EXACT_COLUMN_PREFIX + name for name in names))
