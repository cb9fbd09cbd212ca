"""Incremental maintenance of an SCD Type 2 table, with support for late-arriving changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, expr

from lakeweir.functions.columns import all_not_null, quote_identifiers
from lakeweir.operators.bounded import is_in_ids, inline_or_materialize
from lakeweir.operators.latest import latest_per_key
from lakeweir.operators.versions import build_scd2_history
from lakeweir.operators.windows import MAX_SLICE_BOUNDARIES, SLICE_ROWS
from lakeweir.sinks.definition import MERGE_ON_READ, TableDefinition
from lakeweir.sinks.table import Table
from lakeweir.workspace import staged, staging

_RANGE = "key_range"
_COUNT = "_changes_of_key"
_IS_DELETE = "_is_delete"


@dataclass(frozen=True)
class VersionHistory:
    """An SCD Type 2 table (``versions``) and the change log (``journal``) it is derived from.

    A late change cannot be applied from the versions alone: it may precede a delete, or turn a
    previous no-op change into a new version. Every change is therefore retained, and each batch
    recomputes the versions of the keys it affects. Replaying a batch is idempotent.

    :param tie_breakers: columns that order changes with the same key and time; the greatest wins.
    :param delete_when: SQL predicate that marks a change as a delete.
    :param key_range: SQL expression that maps adjacent keys to the same integer. The journal is
        partitioned by it, and a batch reads only the partitions that contain its keys.
    :param slice_rows: approximate maximum number of changes per key for a single task to sort.
    """

    versions: Table
    journal: Table
    keys: Sequence[str]
    time: str
    tie_breakers: Sequence[str]
    values: Sequence[str]
    delete_when: str = "false"
    key_range: str = "0"
    slice_rows: int = SLICE_ROWS

    def apply(self, batch: DataFrame) -> None:
        """Apply a batch of changes, dropping those with a null key column or timestamp."""
        required_cols = [*self.keys, self.time]
        batch = batch.where(all_not_null(required_cols)).withColumn(
            _RANGE, expr(self.key_range)
        )
        self.journal.create_if_missing(TableDefinition(batch.schema, [_RANGE]))
        version = self.journal.append(batch)
        new_changes = self.journal.read_appended(version - 1, version)
        with staging() as stage:
            # Staging makes the keys a plain scan, so Spark can apply its skew join optimization.
            counts = stage(self._count_per_key(new_changes))
            batch_keys, changes = counts.drop(_COUNT), new_changes
            if self.journal.log.read(version - 1).data:
                partition_filter = is_in_ids(
                    _RANGE, batch_keys.selectExpr(self.key_range).distinct()
                )
                prior_changes = stage(
                    self.journal.read_keys(batch_keys, version - 1).where(
                        partition_filter
                    )
                )
                changes = new_changes.unionByName(prior_changes)
                counts = counts.unionByName(self._count_per_key(prior_changes))
            self._replace_versions(batch_keys, changes, self._hot_keys(counts))

    def _count_per_key(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy(*quote_identifiers(self.keys)).agg(
            count("*").alias(_COUNT)
        )

    def _hot_keys(self, counts: DataFrame) -> DataFrame:
        """Return keys that may overflow a slice: their new or prior changes exceed half its size.

        A window has at most ``MAX_SLICE_BOUNDARIES`` boundaries, so only that many of the largest
        keys are worth slicing.
        """
        skewed = counts.where(col(_COUNT) > self.slice_rows // 2)
        top_keys = skewed.orderBy(desc(_COUNT)).limit(MAX_SLICE_BOUNDARIES)
        return broadcast(
            inline_or_materialize(top_keys, MAX_SLICE_BOUNDARIES).drop(_COUNT)
        )

    def _replace_versions(
        self, batch_keys: DataFrame, changes: DataFrame, hot_keys: DataFrame
    ) -> None:
        """Recompute and overwrite the versions of ``batch_keys``.

        Deduplication and validity intervals share one shuffle by key. That shuffle would send all
        changes for a hot key to one task, so ``hot_keys`` are staged and sliced separately.
        """
        non_skewed = changes.join(hot_keys, list(self.keys), "anti").repartition(
            *quote_identifiers(self.keys)
        )
        non_skewed_history = self._periods(
            self._without_ties(non_skewed), slice_rows=None
        )
        with staged(
            self._without_ties(changes.join(hot_keys, list(self.keys), "semi"))
        ) as skewed:
            history = non_skewed_history.unionByName(
                self._periods(skewed, self.slice_rows)
            )
            definition = TableDefinition(history.schema, table_type=MERGE_ON_READ)
            self.versions.create_if_missing(definition).overwrite_keys(
                batch_keys, history
            )

    def _without_ties(self, changes: DataFrame) -> DataFrame:
        latest = latest_per_key(changes, [*self.keys, self.time], self.tie_breakers)
        columns = quote_identifiers([*self.keys, self.time, *self.values])
        return latest.selectExpr(*columns, f"({self.delete_when}) AS {_IS_DELETE}")

    def _periods(self, changes: DataFrame, slice_rows: int | None) -> DataFrame:
        return build_scd2_history(
            changes,
            self.keys,
            self.time,
            self.values,
            col(_IS_DELETE),
            slice_rows=slice_rows,
        )
