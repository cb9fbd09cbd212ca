"""Resolve the ancestry of table snapshots.

Snapshot ids are opaque and rollbacks leave abandoned branches, so neither the highest id nor the
latest commit identifies the table's current state. Only the history and the parent links do.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit

from lakeweir.operators.bounded import collect_if_small, create_literal_df
from lakeweir.workspace import materialize

MAX_IN_MEMORY_LINKS = 100_000

_LINEAGE_SCHEMA = "snapshot_id bigint, depth int, reach int"


def latest_snapshot(history: DataFrame) -> int | None:
    """Return the latest snapshot id in the history (highest id on ties), or None if it is empty."""
    newest_first = history.orderBy(desc("made_current_at"), desc("snapshot_id"))
    entry = newest_first.select("snapshot_id").first()
    return entry.snapshot_id if entry else None


class Ancestry:
    """The parent links (``snapshot_id``, ``parent_id``) of a table's snapshots.

    Up to ``max_links`` links are collected once and traversed on the driver. Longer logs are
    traversed in Spark by pointer doubling, which takes one pass per doubling of the chain length.
    """

    def __init__(self, snapshots: DataFrame, max_links: int = MAX_IN_MEMORY_LINKS):
        self._links = snapshots.select("snapshot_id", "parent_id").where(
            "parent_id IS NOT NULL"
        )
        self._walk_limit = max_links

    def lineage(self, snapshot: int | None) -> DataFrame:
        """Return a snapshot and its ancestors, or an empty DataFrame for None.

        ``depth`` is the number of parent links from the given snapshot. Traversal stops at a
        missing parent or an already visited id. Each returned snapshot's own lineage is the rows
        with a depth of at least its ``reach``, which equals its depth unless it is in a cycle.
        """
        if snapshot is not None and self._parents is None:
            return self._by_doubling(snapshot)
        depths: dict[int, int] = {}
        while snapshot is not None and snapshot not in depths:
            depths[snapshot] = len(depths)
            snapshot = self._parents.get(snapshot)
        cycle_start = depths.get(snapshot, len(depths))
        rows = [
            (snapshot_id, depth, min(depth, cycle_start))
            for snapshot_id, depth in depths.items()
        ]
        return create_literal_df(self._links.sparkSession, rows, _LINEAGE_SCHEMA)

    def descends_from(self, snapshot: int, ancestor: int) -> bool:
        """Return whether ``ancestor`` is in the lineage of ``snapshot``."""
        return (
            not self.lineage(snapshot).where(col("snapshot_id") == ancestor).isEmpty()
        )

    @cached_property
    def _parents(self) -> dict[int, int] | None:
        links = collect_if_small(self._links, self._walk_limit)
        return None if links is None else dict(links)

    def _by_doubling(self, snapshot: int) -> DataFrame:
        visited = create_literal_df(
            self._links.sparkSession, [(snapshot, 0, 0)], _LINEAGE_SCHEMA
        ).drop("reach")
        jumps, stride = self._links, 1
        # Invariant: ``visited`` covers depths below ``stride``; each jump spans ``stride`` links.
        while visited.count() == stride:
            frontier = visited.join(jumps, "snapshot_id").select(
                "parent_id", col("depth") + stride
            )
            min_depths = (
                visited.union(frontier)
                .groupBy("snapshot_id")
                .agg(F.min("depth").alias("depth"))
            )
            next_jumps = jumps.toDF("snapshot_id", "via").join(
                jumps.toDF("via", "parent_id"), "via"
            )
            visited = materialize(min_depths)
            jumps = materialize(next_jumps.drop("via"))
            stride = stride * 2

        oldest = visited.orderBy(desc("depth")).limit(1)
        oldest_parent = oldest.join(self._links, "snapshot_id").selectExpr(
            "parent_id AS snapshot_id"
        )
        cycle_start = (
            visited.join(oldest_parent, "snapshot_id").agg(F.min("depth")).first()[0]
        )
        return visited.withColumn("reach", least("depth", lit(cycle_start).cast("int")))
