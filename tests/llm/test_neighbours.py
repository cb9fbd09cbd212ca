"""Tests for collision-counting nearest-neighbour search, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lakeweir.llm.neighbours import (
    CollisionSettings,
    SortedProjections,
    nearest_neighbours,
)
from lakeweir.llm.queries import nearest_embeddings
from tests.llm.support import sample_rows
from tests.support import multiset, data_folder, create_df, plan_of

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def exact_knn_pairs(
    ids: np.ndarray, vectors: np.ndarray, query_indices, k: int = 10
) -> set[tuple[int, int]]:
    pairs = set()
    for idx in query_indices:
        order = np.lexsort((ids, np.linalg.norm(vectors - vectors[idx], axis=1)))
        pairs |= {
            (ids[idx], neighbour_id) for neighbour_id in ids[order[order != idx][:k]]
        }
    return pairs


def test_recall_and_exact_distances_on_sample_data(spark):
    rows = sample_rows("embeddings", "vec_id", "embedding", size="sf0.1")
    ids, vectors = map(np.array, zip(*rows))
    actual = sorted(nearest_embeddings(spark, data_folder("sf0.1")).collect())
    expected = exact_knn_pairs(ids, vectors, np.flatnonzero(ids % 100 == 0))
    by_id = dict(zip(ids, vectors))

    assert len(actual) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.95 * len(
        expected
    )
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(by_id[row.query_id], by_id[row.vec_id]), 1e-14
        )


@pytest.mark.parametrize("scale", [1e-6, 1.0, 1e6])
@pytest.mark.parametrize("clusters, most_measured", [(4_000, 0.25), (100, 0.02)])
def test_distance_computations_are_bounded_at_any_scale(scale, clusters, most_measured):
    rng = np.random.default_rng(0)
    ids = np.arange(4_000)
    centres = rng.normal(size=(clusters, 64))[ids % clusters]
    vectors = scale * (centres + 0.2 * rng.normal(size=centres.shape))
    index = SortedProjections(ids, vectors, CollisionSettings())
    actual = index.search(ids[:30], vectors[:30], 10).to_pydict()
    expected = exact_knn_pairs(ids, vectors, range(30))

    assert len(set(zip(actual["query_id"], actual["vec_id"])) & expected) >= 0.95 * len(
        expected
    )
    assert index.measured <= most_measured * 30 * len(ids)


def test_multi_block_search_with_duplicate_vectors_breaks_ties_by_lowest_id(spark):
    rng = np.random.default_rng(1)
    ids = np.arange(600)
    vectors = rng.normal(size=(600, 8))
    vectors[::3] = vectors[0]
    df = create_df(spark, VECTORS_SCHEMA, *zip(ids.tolist(), vectors.tolist()))
    small_block_settings = CollisionSettings(block_values=64 * 100)
    actual = nearest_neighbours(
        df, df.where("vec_id < 250"), 10, small_block_settings
    ).collect()
    expected = exact_knn_pairs(ids, vectors, range(250))

    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.95 * len(
        expected
    )
    duplicate_ids = [row.vec_id for row in sorted(actual) if row.query_id == 3]
    assert duplicate_ids == [0, *range(6, 33, 3)] and len(actual) == len(expected)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [4.0, 4.0]), (2, [4.0, 4.0]), (3, [1.0, -1e9])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    df = create_df(
        spark,
        VECTORS_SCHEMA,
        *valid_rows,
        *enumerate(invalid_vectors, 4),
        (None, [1.0, 1.0]),
    )
    df = df.withColumns({name: lit("mine") for name in ("block", "dimension", "score")})
    result = nearest_neighbours(df, df.where("vec_id IS NULL OR vec_id NOT IN (2, 3)"))

    assert multiset(result) == multiset([(1, 1, 2, 5.0), (1, 2, 3, 1e9)])


def test_each_cogroup_input_is_shuffled_once_by_partition_id(spark):
    df = create_df(spark, VECTORS_SCHEMA, *((n, [1.0, float(n)]) for n in range(40)))
    plan = plan_of(
        nearest_neighbours(df, df, 3, CollisionSettings(block_values=64 * 10))
    )
    inputs = plan.partition("FlatMapCoGroupsInArrow")[2]

    assert (
        inputs.count("Exchange")
        == inputs.count("Exchange shufflepartitionidpassthrough")
        == 2
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    df = create_df(spark, VECTORS_SCHEMA, (1, [1.0]))
    empty_df = create_df(spark, VECTORS_SCHEMA)

    assert (
        nearest_neighbours(df, empty_df).collect()
        == nearest_neighbours(empty_df, df).collect()
        == []
    )
