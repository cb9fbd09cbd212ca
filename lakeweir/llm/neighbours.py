"""Approximate nearest neighbour search using query-aware LSH with collision counting.

Implements Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor
Search" (VLDB 2015). Each hash function is a random projection, stored as a sorted array. A vector
collides with a query when its projection falls in a window centred on the query's projection.
Windows grow with the search radius (virtual rehashing), and a vector's exact distance is computed
once its collision count reaches a threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    size,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lakeweir.llm.arrays import get_values_and_offsets
from lakeweir.llm.frames import array_literal
from lakeweir.llm.tasks import ship_library

# Window half-width, in standard deviations of a projected difference whose norm equals the radius.
_HALF_WINDOW = 1.25
_LEAST_WIDENING, _MOST_WIDENING = 1.2, 4.0
# Collision count that marks a vector as visited. It stays negative after further collisions.
_VISITED_SENTINEL = -(1 << 30)
_QUERY_BATCH_SIZE = 256

_TILE_KEYS = ("dimension", "block", "query_block")
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CollisionSettings:
    """Parameters for the LSH index and its collision threshold.

    Each block of about ``block_values`` vector components is indexed by ``projections`` sorted
    arrays. The threshold is ``margin`` standard deviations below the expected collision count of a
    vector at the search radius. A larger margin improves recall but computes more exact distances.
    """

    projections: int = 128
    margin: float = 1.5
    block_values: int = 1 << 19
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Minimum collision count at which a vector's exact distance is computed."""
        collision_prob = math.erf(_HALF_WINDOW / math.sqrt(2))
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return max(
            1, math.floor(self.projections * collision_prob - self.margin * stddev)
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: CollisionSettings = CollisionSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance in double precision. Ties go to
    the smaller id, and vectors with the same id as the query are excluded. If there are at most
    ``k`` candidates, all are returned.

    Every vector is indexed. Both inputs are hash-partitioned into blocks so that clusters of
    identical vectors do not cause skew. Each tile, a pair of one vector block and one query block,
    is searched by a single task.

    Rows with a null id are dropped, as are vectors that are null, zero or have a null or non-finite
    component. Only vectors of the same dimension are compared. Duplicate ids are deduplicated,
    keeping the minimum distance. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(vectors.sparkSession)
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    blocks, query_blocks = (_block_counts(df, settings) for df in (vectors, queries))
    n_tiles = sum(
        count * query_blocks.get(dimension, 0) for dimension, count in blocks.items()
    )
    n_tasks = max(
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_tiles // 16,
    )

    def group_by_tile(
        df: DataFrame, block_col: str, counts: dict, other_col: str, other_counts: dict
    ):
        block = pmod(F.hash("vec_id", "embedding"), _lookup_by_dimension(counts))
        other_blocks = explode(sequence(lit(0), _lookup_by_dimension(other_counts) - 1))
        tiled = df.withColumn(block_col, block).withColumn(other_col, other_blocks)
        # Assign tiles round-robin: they are few and expensive, so hashing would cause task skew.
        tile_id = col("query_block") * _lookup_by_dimension(blocks).cast(
            "bigint"
        ) + col("block")
        tiled = tiled.withColumn(
            "task", pmod(tile_id + col("dimension"), n_tasks).cast("int")
        )
        return tiled.repartitionById(n_tasks, "task").groupBy("task", *_TILE_KEYS)

    def search_tile(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        if not vector_block.num_rows or not query_block.num_rows:
            return _NEIGHBOUR_SCHEMA.empty_table()
        index = SortedProjections(*_to_ids_and_matrix(vector_block), settings)
        starts = range(0, query_block.num_rows, _QUERY_BATCH_SIZE)
        batches = (
            _to_ids_and_matrix(query_block.slice(start, _QUERY_BATCH_SIZE))
            for start in starts
        )
        return pa.concat_tables(index.search(*batch, k) for batch in batches)

    vector_tiles = group_by_tile(vectors, "block", blocks, "query_block", query_blocks)
    query_tiles = group_by_tile(queries, "query_block", query_blocks, "block", blocks)
    candidates = vector_tiles.cogroup(query_tiles).applyInArrow(
        search_tile, from_arrow_schema(_NEIGHBOUR_SCHEMA)
    )
    deduped = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return deduped.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class SortedProjections:
    """LSH index over one block of vectors. ``measured`` counts exact distance computations."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionSettings
    ):
        self.ids = ids
        self.vectors = vectors
        self.threshold = settings.threshold
        self.directions = _random_directions(vectors.shape[1], settings)
        projected = self.directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self.sorted_values = np.take_along_axis(projected, order, axis=1)
        self.sorted_rows = order.ravel().astype(np.min_scalar_type(len(ids)))
        self.first_radius = np.median(np.abs(projected)) / 8 or 1.0
        self.measured = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Expand each query's search radius until it contains ``k`` verified neighbours."""
        centres = queries @ self.directions.T
        low = high = self._places(centres, "left")
        counts = np.zeros((len(queries), len(self.ids)), np.int32)
        counts[query_ids[:, None] == self.ids] = _VISITED_SENTINEL
        radii = np.full(len(queries), self.first_radius)
        top_k = [(self.ids[:0], np.empty(0))] * len(queries)
        active = np.arange(len(queries))
        while len(active):
            half_width = _HALF_WINDOW * radii[active, None]
            new_low = self._places(centres[active] - half_width, "left")
            new_high = self._places(centres[active] + half_width, "right")
            starts = np.hstack([new_low, high])
            stops = np.hstack([low, new_high])
            still_active = []
            for i, q in enumerate(active.tolist()):
                counts[q] += self._collisions(starts[i], stops[i])
                # Projections of very large components overflow, so fall back to exact distances.
                min_collisions = self.threshold if math.isfinite(radii[q]) else 0
                rows = np.flatnonzero(counts[q] >= min_collisions)
                counts[q, rows] = _VISITED_SENTINEL
                top_k[q] = self._nearest(*top_k[q], queries[q], rows, k)
                kth_distance = top_k[q][1][-1] if len(top_k[q][1]) == k else np.inf
                max_count = counts[q].max()
                if kth_distance > radii[q] and max_count >= 0:
                    radii[q] = self._next_radius(radii[q], kth_distance, max_count)
                    still_active.append(i)
            active = active[still_active]
            low = new_low[still_active]
            high = new_high[still_active]
        ids, scores = zip(*top_k)
        repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
            _NEIGHBOUR_SCHEMA,
        )

    def _places(self, values: np.ndarray, side: str) -> np.ndarray:
        """Return each query's insertion point per projection, as an index into ``sorted_rows``."""
        positions = [
            np.searchsorted(*pair, side) for pair in zip(self.sorted_values, values.T)
        ]
        return np.column_stack(positions) + len(self.ids) * np.arange(len(positions))

    def _collisions(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Count each vector's collisions in the ranges newly covered by the expanded windows."""
        slices = [
            self.sorted_rows[a:b] for a, b in zip(starts.tolist(), stops.tolist())
        ]
        return np.bincount(np.concatenate(slices), minlength=len(self.ids))

    def _next_radius(
        self, radius: float, kth_distance: float, max_collisions: int
    ) -> float:
        """Return the next search radius, scaled by the shortfall in collisions.

        Collisions grow no faster than the radius, so a smaller step would find no new candidates.
        The radius is capped at ``kth_distance``, since no vector beyond it can enter the top k.
        """
        growth = self.threshold / max(max_collisions, 1)
        return min(
            kth_distance, radius * min(max(growth, _LEAST_WIDENING), _MOST_WIDENING)
        )

    def _nearest(
        self,
        ids: np.ndarray,
        scores: np.ndarray,
        query: np.ndarray,
        rows: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the candidate ``rows`` and merge them into the top ``k``, deduplicating by id."""
        if not len(rows):
            return ids, scores
        self.measured += len(rows)
        distances = np.sqrt(np.square(self.vectors[rows] - query).sum(axis=1))
        in_range = distances <= (scores[-1] if len(scores) == k else np.inf)
        ids = np.append(ids, self.ids[rows[in_range]])
        scores = np.append(scores, distances[in_range])
        order = np.lexsort((ids, scores))
        top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
        return ids[top_indices], scores[top_indices]


def _random_directions(dimension: int, settings: CollisionSettings) -> np.ndarray:
    """Generate random directions in orthogonal sets to reduce the variance of collision counts."""
    rng = np.random.default_rng(settings.seed)
    set_size = min(dimension, settings.projections)
    samples = rng.normal(
        size=(-(-settings.projections // set_size), dimension, set_size)
    )
    return np.hstack(np.linalg.qr(samples).Q).T[: settings.projections] * math.sqrt(
        dimension
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    vec_id = col("vec_id").cast("bigint")
    embedding = col("embedding")
    columns = {"vec_id": vec_id, "embedding": embedding, "dimension": size(embedding)}
    return df.where(is_valid).select(
        *(column.alias(name) for name, column in columns.items())
    )


def _block_counts(df: DataFrame, settings: CollisionSettings) -> dict[int, int]:
    """Return the number of blocks for each vector dimension.

    A minimum row width applies because the index uses memory per row, even for short vectors.
    """
    row_counts = df.groupBy("dimension").count().collect()
    min_width = settings.projections // 2
    return {
        d: math.ceil(count * max(d, min_width) / settings.block_values)
        for d, count in row_counts
    }


def _lookup_by_dimension(counts: dict[int, int]) -> Column:
    lookup = map_from_arrays(
        array_literal(counts, "int"), array_literal(counts.values(), "int")
    )
    return try_element_at(lookup, "dimension")


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, _ = get_values_and_offsets(table["embedding"])
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        table.num_rows, -1
    )
