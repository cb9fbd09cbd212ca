"""Read a table stored as its full row history plus a snapshot log."""

from __future__ import annotations

import copy
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    when,
)

from lakeweir.functions.columns import quote_identifiers
from lakeweir.functions.times import utc_literal
from lakeweir.operators.bounded import (
    MAX_COLLECT_ROWS,
    is_in_ids,
    add_membership_flags,
    inline_or_materialize,
)
from lakeweir.operators.windows import SlicedWindow
from lakeweir.sources.lineage import Ancestry, latest_snapshot


class SnapshotTable:
    """A versioned table backed by three DataFrames.

    :param rows: every row ever written, with the snapshot that added it (``added_in``) and the
        snapshot that removed it (``removed_in``), if any.
    :param snapshots: ``snapshot_id``, ``parent_id`` and ``commit_kind`` of every commit.
    :param history: when each ``snapshot_id`` became current (``made_current_at``).
    :param most_listed: maximum number of lineage ids to inline in a filter.

    A row is *visible* at a snapshot if it was added but not removed within its lineage. Reads
    are plain filters on the two id columns, which avoids a shuffle and allows pruning when the
    table is partitioned by ``added_in``. Longer lineages use a join instead, built so that Spark
    can handle the skew from a very large commit or from the many rows that were never removed.
    """

    def __init__(
        self,
        rows: DataFrame,
        snapshots: DataFrame,
        history: DataFrame,
        most_listed: int = MAX_COLLECT_ROWS,
    ):
        self.rows = rows
        self.snapshots = snapshots
        self.history = history
        self.most_listed = most_listed
        self.ancestry = Ancestry(snapshots)

    def as_of(self, timestamp: datetime | None) -> SnapshotTable:
        """Return the table as of a UTC timestamp (time travel), or its current state for None."""
        table = copy.copy(self)
        if timestamp is not None:
            table.history = self.history.where(
                col("made_current_at") <= utc_literal(timestamp)
            )
        return table

    def current_snapshot(self) -> int | None:
        """Return the current snapshot id, or None if the history is empty."""
        return latest_snapshot(self.history)

    def descends_from(self, snapshot: int, ancestor: int) -> bool:
        """Return whether ``snapshot`` is ``ancestor`` or one of its descendants."""
        return self.ancestry.descends_from(snapshot, ancestor)

    def read(self, snapshot: int | None = None) -> DataFrame:
        """Return the rows visible at a snapshot, by default the current one."""
        lineage = self._lineage_ids(
            self.current_snapshot() if snapshot is None else snapshot
        )
        added = self.rows.where(is_in_ids("added_in", lineage, self.most_listed))
        flagged = self._marked(added, "removed_in", _is_removed=lineage)
        return flagged.where("NOT _is_removed").drop("removed_in", "_is_removed")

    def read_appended(self, after: int | None, upto: int | None) -> DataFrame:
        """Return the rows appended between ``after`` (exclusive) and ``upto`` (inclusive).

        Rows that were later removed are included; rows written by overwrites are not.
        """
        return self.rows.where(self.is_appended(after, upto)).drop("removed_in")

    def is_appended(self, after: int | None, upto: int | None) -> Column:
        """Return a predicate for rows appended in the lineage of ``upto`` but not of ``after``."""
        is_old = is_in_ids("snapshot_id", self._lineage_ids(after))
        is_new = is_in_ids("snapshot_id", self._lineage_ids(upto)) & _is_not_true(
            is_old
        )
        appends = self.snapshots.where(is_new & (col("commit_kind") == "append"))
        return is_in_ids("added_in", appends.select("snapshot_id"))

    def net_changes(self, start: int | None, end: int | None) -> DataFrame:
        """Return the rows visible at exactly one of two snapshots, with a ``change_type``.

        Applying the ``insert`` and ``delete`` rows to the start snapshot produces the end
        snapshot. None represents the empty table before the first snapshot.
        """
        start_lineage = self._lineage_ids(start)
        end_lineage = self._lineage_ids(end)
        flagged = self._marked(
            self.rows, "added_in", _was_added=start_lineage, _is_added=end_lineage
        )
        flagged = self._marked(
            flagged, "removed_in", _was_removed=start_lineage, _is_removed=end_lineage
        )
        was_visible = expr("_was_added AND NOT _was_removed")
        is_visible = expr("_is_added AND NOT _is_removed")
        change_type = (
            when(is_visible, "insert").otherwise("delete").alias("change_type")
        )
        data_columns = quote_identifiers(
            self.rows.drop("added_in", "removed_in", "change_type").columns
        )
        return flagged.where(was_visible != is_visible).select(
            *data_columns, change_type
        )

    def read_withdrawn(self) -> DataFrame:
        """Return the rows added by snapshots that were once current but have been rolled back.

        A job that ran before the rollback may have loaded them, and no later append retracts them.
        """
        lineage = self._lineage_ids(self.current_snapshot())
        rolled_back_ids = self.history.select("snapshot_id").subtract(lineage)
        return self.rows.where(is_in_ids("added_in", rolled_back_ids)).drop(
            "removed_in"
        )

    def describe_history(self) -> DataFrame:
        """Return each history entry with its replacement time, commit kind and row counts."""
        events = self.rows.select(
            posexplode(array("added_in", "removed_in")).alias(
                "is_removal", "snapshot_id"
            )
        )
        row_counts = events.groupBy("snapshot_id").agg(
            count_if(col("is_removal") == 0).alias("rows_added"),
            count_if(col("is_removal") == 1).alias("rows_removed"),
        )
        return (
            SlicedWindow.over(self.history, [], ["made_current_at", "snapshot_id"])
            .lead("replaced_at", col("made_current_at"))
            .result()
            .join(
                self.snapshots.select("snapshot_id", "commit_kind"),
                "snapshot_id",
                "left",
            )
            .join(row_counts, "snapshot_id", "left")
            .fillna(0, ["rows_added", "rows_removed"])
            .selectExpr(
                "snapshot_id",
                "made_current_at",
                "replaced_at",
                "replaced_at IS NULL AS is_latest",
                "commit_kind",
                "rows_added",
                "rows_removed",
            )
        )

    def describe_lineage(self, snapshot: int | None) -> DataFrame:
        """Return a snapshot and its ancestors, each with its ``depth`` and two row counts.

        ``table_rows`` counts the rows visible at that snapshot, and ``rows_appended_since`` counts
        the rows an incremental read from it would return. Both are running sums over per-commit
        counts, so the rows are scanned once regardless of lineage length.
        """
        lineage = self.ancestry.lineage(snapshot)
        deltas = self._steps(lineage).withColumn("is_step", lit(True))
        timeline = inline_or_materialize(
            lineage.unionByName(deltas, allowMissingColumns=True)
        )
        # This ordering counts a snapshot's own delta in table_rows but not in rows_appended_since.
        return (
            SlicedWindow.over(timeline, [], ["reach", "is_step"])
            .running_sum("table_rows", col("growth"), descending=True)
            .running_sum("rows_appended_since", col("appended"))
            .result()
            .where("is_step IS NULL")
            .select("snapshot_id", "depth", "table_rows", "rows_appended_since")
            .fillna(0, ["table_rows", "rows_appended_since"])
        )

    def _steps(self, lineage: DataFrame) -> DataFrame:
        """Compute the net row count change (``growth``) and rows ``appended`` per ``reach``."""
        added_lookup = lineage.join(self.snapshots, "snapshot_id", "left").selectExpr(
            "snapshot_id AS added_in", "reach AS born", "commit_kind"
        )
        removed_lookup = lineage.selectExpr(
            "snapshot_id AS removed_in", "reach AS gone"
        )
        return (
            self.rows.groupBy("added_in", "removed_in")
            .agg(count("*").alias("n"))
            .join(added_lookup, "added_in")
            .join(removed_lookup, "removed_in", "left")
            .selectExpr("""stack(2,
                    born, n, if(commit_kind = 'append', n, 0L),
                    least(born, coalesce(gone, -1)), -n, 0L
                ) AS (reach, growth, appended)""")
            .groupBy("reach")
            .agg(F.sum("growth").alias("growth"), F.sum("appended").alias("appended"))
        )

    def _lineage_ids(self, snapshot: int | None) -> DataFrame:
        return self.ancestry.lineage(snapshot).select("snapshot_id")

    def _marked(self, rows: DataFrame, column: str, **lineages: DataFrame) -> DataFrame:
        return add_membership_flags(rows, column, lineages, self.most_listed)


def _is_not_true(condition: Column) -> Column:
    return ~coalesce(condition, lit(False))
