"""Distributed set similarity join that partitions regions by pivot until each fits in one task.

Each region member has a ``node``, its ``n_shingles`` and a ``group``, the id of a node it is known
to be connected to. A region whose members all share one group needs no further comparisons.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from lakeweir.llm import voronoi
from lakeweir.llm.frames import broadcast_if_small
from lakeweir.llm.tasks import ship_library
from lakeweir.operators.bounded import create_literal_df
from lakeweir.workspace import Stage

# A cell with more than this fraction of its parent region's members is not split again.
_MAX_SHRINK_RATIO = 0.75
# Tiling replicates members once per block, so blocks may exceed the member limit by this factor.
_BLOCK_GROWTH = 8
_MEMBER_COLUMNS = ["region", "node", "group"]
_MEMBER_BYTES = 48
_PAIR_SCHEMA = "node long, other long, similarity double"
_JOIN, _SPLIT, _TILE = "join", "split", "tile"


@dataclass(frozen=True)
class RegionLimits:
    """Size limits above which a region is split across tasks. They do not affect results."""

    members: int = 128
    shingles: int = 1 << 20


@dataclass(frozen=True)
class RegionJoin:
    """Self-join of ``sets`` (``node``, ``shingles``) with a similarity threshold of ``percent``."""

    sets: DataFrame
    percent: int
    limits: RegionLimits
    stage: Stage

    def links(self, members: DataFrame) -> DataFrame:
        """Return edges that yield the same connected components as each region's similar pairs.

        ``members`` needs ``region``, ``node`` and ``n_shingles``. At most one edge is emitted per
        member of each cell, rather than every pair in a group.
        """
        small_regions, edges = self._small_regions(members, settle=True)
        if small_regions is not None:
            edges.append(
                self._in_tasks(
                    small_regions, _find_group_merges, "node long, group long"
                )
            )
        return reduce(DataFrame.union, edges)

    def pairs(self, members: DataFrame) -> DataFrame:
        """Return all distinct similar pairs within regions: ``node``, ``other``, ``similarity``."""
        small_regions, _ = self._small_regions(members, settle=False)
        if small_regions is None:
            return create_literal_df(members.sparkSession, [], _PAIR_SCHEMA)
        return self._in_tasks(small_regions, _pairs, _PAIR_SCHEMA).distinct()

    def _small_regions(
        self, members: DataFrame, *, settle: bool
    ) -> tuple[DataFrame | None, list[DataFrame]]:
        """Split regions until each fits in one task, returning their members and any edges found.

        With ``settle``, members similar to the same pivot are grouped and not compared pairwise.
        """
        ship_library(members.sparkSession)
        no_parent = lit(None).cast("bigint")
        members = members.withColumns({"group": col("node"), "parent_size": no_parent})
        edges, ready = [], []
        while members is not None:
            members = self.stage(
                members if settle else members.withColumn("group", col("node"))
            )
            edges.append(members.select("node", "group"))
            by_step = self._next_steps(members)
            if _JOIN in by_step:
                ready.append(by_step[_JOIN].select(*_MEMBER_COLUMNS))
            if _TILE in by_step:
                ready.append(self._tiles(self.stage(by_step[_TILE])))
            members = (
                self._cells(self.stage(by_step[_SPLIT])) if _SPLIT in by_step else None
            )
        return self.stage(reduce(DataFrame.union, ready)) if ready else None, edges

    def _next_steps(self, members: DataFrame) -> dict[str, DataFrame]:
        """Return the members of multi-group regions, keyed by next step: join, split or tile."""
        size, limits = count("*"), self.limits
        n_slices = _parts(size, limits.members, F.sum("n_shingles"), limits.shingles)
        is_skewed = size > _MAX_SHRINK_RATIO * F.max("parent_size")
        step = when(n_slices == 1, _JOIN).when(is_skewed, _TILE).otherwise(_SPLIT)
        step = when(F.min("group") < F.max("group"), step).alias("step")
        regions = members.groupBy("region").agg(
            size.alias("size"), n_slices.alias("slices"), step
        )
        regions = self.stage(regions.dropna())
        steps = regions.agg(collect_set("step")).first()[0]
        return {
            name: members.join(regions.where(regions.step == name), "region")
            for name in steps
        }

    def _cells(self, members: DataFrame) -> DataFrame:
        """Partition each region into Voronoi cells, using the same pivots for all of its slices."""
        node_hash = xxhash64("region", "node")
        rank = row_number().over(
            Window.partitionBy("region").orderBy(node_hash, "node")
        )
        sampled = members.withColumn("rank", rank).where(col("rank") <= voronoi.PIVOTS)
        sampled = self.stage(self._with_shingles(sampled.select(*_MEMBER_COLUMNS)))
        sampled = broadcast_if_small(sampled, _MEMBER_BYTES + 8 * F.size("shingles"))

        keys = ["region", "slice"]
        slice_id = pmod(node_hash, "slices").alias("slice")
        pivots = (
            members.select("region", slice_id)
            .distinct()
            .toDF(*keys)
            .join(sampled, "region")
        )
        slices = self._with_shingles(members).select("*", slice_id)
        percent = self.percent
        cells = (
            slices.groupBy(*keys)
            .cogroup(pivots.groupBy(*keys))
            .applyInArrow(
                lambda region_slice, pivots: _assign_cells(
                    region_slice, pivots, percent
                ),
                "region long, node long, n_shingles long, parent_size long, group long, cell long",
            )
        )
        return cells.withColumn("region", xxhash64("region", "cell")).drop("cell")

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Tile regions that pivots cannot split into block pairs that each fit in one task.

        These regions are dominated by one group of near-duplicates, the core. Core blocks are never
        paired with each other, so the cost is linear in the size of the core.
        """
        totals = count("*").alias("size"), F.sum("n_shingles").alias("shingles")
        groups = members.groupBy("region", "group").agg(*totals)
        largest_group = F.max(struct("size", "shingles", "group")).alias("core")
        cores = groups.groupBy("region").agg(
            largest_group, F.sum("shingles").alias("shingles")
        )
        members = members.join(self.stage(cores), "region")
        core = col("core")

        noncore_size = col("size") - core["size"]
        noncore_shingles = col("shingles") - core["shingles"]
        min_size = self.limits.members
        max_shingles = self.limits.shingles / 2
        block_size = least(
            greatest(noncore_size, lit(min_size)), lit(_BLOCK_GROWTH * min_size)
        )
        noncore_blocks = _parts(
            noncore_size, block_size, noncore_shingles, max_shingles
        )
        core_blocks = _parts(core["size"], block_size, core["shingles"], max_shingles)

        in_core = col("group") == core["group"]
        node_hash = xxhash64("node")
        block = when(in_core, noncore_blocks + pmod(node_hash, core_blocks)).otherwise(
            pmod(node_hash, noncore_blocks)
        )
        partners = sequence(
            lit(0),
            when(in_core, noncore_blocks).otherwise(noncore_blocks + core_blocks) - 1,
        )
        paired = members.withColumn("block", block).withColumn(
            "partner", explode(partners)
        )
        tile_id = xxhash64(
            "region", least("block", "partner"), greatest("block", "partner")
        )
        return paired.select(tile_id.alias("region"), "node", "group")

    def _in_tasks(
        self,
        members: DataFrame,
        join_fn: Callable[[pa.Table, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        percent = self.percent
        regions = self._with_shingles(members).groupBy("region")
        return regions.applyInArrow(lambda table: join_fn(table, percent), schema)

    def _with_shingles(self, members: DataFrame) -> DataFrame:
        sets = self.sets.select("node", "shingles")
        return sets.join(broadcast_if_small(members, _MEMBER_BYTES), "node")


def _parts(
    n_members: Column, max_members, n_shingles: Column, max_shingles: float
) -> Column:
    return ceil(greatest(n_members / max_members, n_shingles / max_shingles))


def _assign_cells(region_slice: pa.Table, pivots: pa.Table, percent: int) -> pa.Table:
    table = pa.concat_tables(
        [pivots.sort_by("node"), region_slice], promote_options="default"
    )
    groups = table["group"].to_numpy().copy()
    indices = np.arange(table.num_rows)
    cells = voronoi.split(
        voronoi.BitmapSets(table["shingles"], percent), indices, len(pivots), groups
    )
    cell_rows = np.concatenate(cells)
    cell_ids = np.repeat(np.arange(len(cells)), list(map(len, cells)))
    members = table.select(["region", "node", "n_shingles", "size"]).take(cell_rows)
    members = members.rename_columns({"size": "parent_size"})
    return members.append_column("group", [groups[cell_rows]]).append_column(
        "cell", [cell_ids]
    )


def _find_group_merges(region: pa.Table, percent: int) -> pa.Table:
    old_groups = region["group"].to_numpy()
    new_groups = old_groups.copy()
    voronoi.join_region(voronoi.BitmapSets(region["shingles"], percent), new_groups)
    return pa.table({"node": old_groups, "group": new_groups}).filter(
        old_groups != new_groups
    )


def _pairs(region: pa.Table, percent: int) -> pa.Table:
    matches = voronoi.find_region_pairs(voronoi.BitmapSets(region["shingles"], percent))
    *pair_indices, similarities = map(np.concatenate, zip(*matches))
    node_ids = region["node"].to_numpy()[pair_indices]
    return pa.table(
        {"node": node_ids.min(0), "other": node_ids.max(0), "similarity": similarities}
    )
