"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from lakeweir.workspace import Stage


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two non-null integer columns. Each iteration attaches every node to its smallest
    neighbour, flattens the trees by pointer jumping and contracts the edges. The number of
    iterations is logarithmic. Each step is materialized with ``stage``, which truncates the lineage
    and lets Spark split skewed joins on the root of a very large component.
    """
    edges = stage(_normalize_edges(edges))
    roots = edges.limit(0)
    while not edges.isEmpty():
        parents = _compress_paths(
            stage(edges.groupBy("node").agg(F.min("root").alias("root"))), stage
        )
        edges = stage(
            _normalize_edges(
                map_to_roots(map_to_roots(edges, "node", parents), "root", parents)
            )
        )
        roots = stage(map_to_roots(roots, "root", parents).unionByName(parents))
    return roots


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = df.join(roots.toDF(column, "next"), column, "left")
    return joined.withColumn(column, coalesce("next", column)).select(*df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        greatest(*edges.columns).alias("node"),
        least(*edges.columns).alias("root"),
    ]
    return edges.select(*endpoints).where(col("node") != col("root")).distinct()


def _compress_paths(parents: DataFrame, stage: Stage) -> DataFrame:
    while not parents.join(
        parents.select("root").distinct().toDF("node"), "node"
    ).isEmpty():
        parents = stage(map_to_roots(parents, "root", parents))
    return parents
