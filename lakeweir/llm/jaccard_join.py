"""Find near-duplicate document pairs and groups with an exact metric-space join on shingle sets.

Unrelated texts share no shingles, so they are all at distance 1 from every pivot and pivots cannot
separate them. The initial regions are therefore derived from the shingles: for each of its rarest
shingles, a document is assigned to the region of the first document containing that shingle. Pivots
then partition the regions into Voronoi cells (:mod:`~lakeweir.llm.regions`), and every match is
found by comparison with a pivot. No step introduces false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakeweir.llm.components import connected_components, map_to_roots
from lakeweir.llm.frames import broadcast_if_small
from lakeweir.llm.regions import RegionJoin, RegionLimits
from lakeweir.llm.shingles import shingle_set
from lakeweir.workspace import Stage, materialize, staging

# The prefilter samples this multiple of the largest fraction of shingles that can be unique to a
# document that still has a match.
_PREFILTER_HEADROOM = 1.4


@dataclass(frozen=True)
class Similarity:
    """Documents match if they share at least ``percent`` of all their ``width``-word shingles."""

    width: int = 5
    percent: int = 80
    limits: RegionLimits = RegionLimits()

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("need a width of at least 1, and a percent from 1 to 100")


class SimilarDocuments(NamedTuple):
    """The result of a similarity join.

    Documents with identical shingle sets form an equivalence class, identified by its minimum id.

    ``pairs`` has one row per pair of matching classes: ``class_id``, ``partner_id`` (never less
    than ``class_id``) and their Jaccard ``similarity``. ``members`` has one row per document:
    ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links``, the number of other documents it matches.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_documents(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarDocuments:
    """Find all matching pairs of distinct shingle sets.

    Exact duplicates are counted but not expanded into pairs. The cost grows with the number of
    pairs. If only the connected components are needed, use :func:`group_near_duplicates`, which
    makes far fewer comparisons on large groups of near-duplicates.

    A document with null text or no words forms its own class and has no matches. Each row is a
    separate document even if its id is null or duplicated, so distinct classes may have null or
    equal ids. Empty input returns no rows, and other columns are ignored.
    """
    with staging() as stage:
        singletons, candidate_ids = _prefilter_documents(docs, similarity, stage)
        rows, region_join, regions = _prepare_join(
            docs, candidate_ids, similarity, stage
        )
        rows, edges = stage(rows), stage(region_join.pairs(regions))
        classes = rows.groupBy("node").agg(F.min("doc_id"), count("*"))
        classes = stage(classes.toDF("node", "class_id", "copies"))
        partners = classes.toDF("other", "partner_id", "partner_copies")
        edges = stage(edges.join(classes, "node").join(partners, "other"))

        endpoints = edges.select("node", "partner_copies").union(
            edges.select("other", "copies")
        )
        endpoints = endpoints.union(classes.select("node", col("copies") - 1))
        match_counts = endpoints.groupBy("node").agg(
            F.sum("partner_copies").alias("n_links")
        )
        members = rows.join(stage(classes.join(match_counts, "node")), "node")
        members = members.select("doc_id", "n_shingles", "class_id", "n_links")
        members = members.union(
            singletons.select("doc_id", "n_shingles", "doc_id", lit(0))
        )

        ids = sort_array(array("class_id", "partner_id"))
        pairs = edges.select(
            ids[0].alias("class_id"), ids[1].alias("partner_id"), "similarity"
        )
        return SimilarDocuments(materialize(pairs), materialize(members))


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the minimum id in the row's connected component, and is null only if every
    id in the component is null. Documents with null text or no words have no shingles and no
    matches. Each row is a separate document even if its id is null or duplicated.
    Empty input returns no rows, and other columns are ignored.
    """
    with staging() as stage:
        singletons, candidate_ids = _prefilter_documents(docs, similarity, stage)
        grouped = _assign_components(docs, candidate_ids, similarity, stage)
        return materialize(
            grouped.select("doc_id", "n_shingles", "component_id").union(
                singletons.select("doc_id", "n_shingles", "doc_id")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with all its columns, from each :func:`group_near_duplicates` group.

    The row with the minimum id is kept. If several rows share that id, exactly one is kept.
    """
    with staging() as stage:
        grouped = _assign_components(
            docs, _prefilter_documents(docs, similarity, stage)[1], similarity, stage
        )
        by_key = grouped.groupBy(col("doc_id").alias("id"), "text_hash")
        keep_flags = by_key.agg(
            bool_or("leads").alias("any"), bool_and("leads").alias("all")
        )
        duplicate_keys = materialize(keep_flags.where(~col("all")))

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        same_text = xxhash64(docs["text"]) == keys["text_hash"]
        join_condition = docs["doc_id"].eqNullSafe(keys["id"]) & same_text
        return docs.join(broadcast_if_small(keys, 24), join_condition, how)

    deduped = join_docs(duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.where(col("any"))
    if tied_keys.isEmpty():
        return deduped
    return deduped.union(
        join_docs(tied_keys, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _prefilter_documents(
    docs: DataFrame, similarity: Similarity, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the id and shingle count of each row that cannot match, and the candidate ids.

    A row cannot match if too many of its shingles occur in no other row. For most rows, sampling
    part of the hash range finds enough of these. All remaining rows are candidates.
    """
    fraction = _PREFILTER_HEADROOM * (100 - similarity.percent) / 100
    shingled = docs.select(
        "doc_id", shingle_set("text", similarity.width, fraction).alias("set")
    )
    row_id = monotonically_increasing_id().alias("row")
    with staging() as temp_stage:
        sampled = temp_stage(
            shingled.select(row_id, "doc_id", "set.n_shingles", "set.shingles")
        )
        by_shingle = sampled.select(
            "row", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        row_bounds = by_shingle.agg(
            F.min("row").alias("row"), F.max("row").alias("last")
        )
        unique_counts = (
            row_bounds.where(col("row") == col("last")).groupBy("row").count()
        )
        sizes = stage(sampled.drop("shingles").join(unique_counts, "row", "left"))

    size = col("n_shingles")
    max_overlap = size - coalesce("count", lit(0))
    candidates = sizes.where(
        (size > 0) & (100 * max_overlap >= similarity.percent * size)
    )
    ids = stage(candidates.select(col("doc_id").alias("id")).distinct())
    ids = broadcast_if_small(ids, 16)
    return sizes.join(ids, sizes["doc_id"].eqNullSafe(ids["id"]), "left_anti"), ids


def _prepare_join(
    docs: DataFrame, ids: DataFrame, similarity: Similarity, stage: Stage
) -> tuple[DataFrame, RegionJoin, DataFrame]:
    """Return the rows for ``ids`` with their ``node``, the region join, and its initial regions."""
    texts = docs.select("doc_id", "text")
    texts = texts.join(ids, texts["doc_id"].eqNullSafe(ids["id"]), "left_semi")
    shingled = texts.withColumn("set", shingle_set("text", similarity.width))
    row_id = monotonically_increasing_id()
    text_hash = xxhash64("text")
    rows = stage(
        shingled.select(
            row_id.alias("row"), "doc_id", text_hash.alias("text_hash"), "set.*"
        )
    )

    # Collapse all rows with identical shingle sets into a single node.
    nodes = stage(rows.groupBy("fingerprint").agg(F.min("row").alias("node")))
    node_ids = broadcast_if_small(nodes.select("node"), 16)
    sets = rows.select(col("row").alias("node"), "n_shingles", "shingles")
    sets = sets.join(node_ids, "node", "left_semi")

    node = when(col("n_shingles") > 0, col("node")).otherwise(col("row"))
    rows = rows.drop("shingles").join(nodes, "fingerprint").withColumn("node", node)
    region_join = RegionJoin(sets, similarity.percent, similarity.limits, stage)
    return (
        rows.drop("fingerprint"),
        region_join,
        _build_initial_regions(sets, similarity.percent, stage),
    )


def _assign_components(
    docs: DataFrame, ids: DataFrame, similarity: Similarity, stage: Stage
) -> DataFrame:
    """Return the rows for ``ids`` with their ``component_id``.

    ``leads`` flags the representative row of each component.
    """
    rows, region_join, regions = _prepare_join(docs, ids, similarity, stage)
    rows = stage(
        map_to_roots(
            rows, "node", connected_components(region_join.links(regions), stage)
        )
    )
    min_row = F.min(struct(col("doc_id").isNull(), "doc_id", "text_hash", "row")).alias(
        "least"
    )
    rows = rows.join(stage(rows.groupBy("node").agg(min_row)), "node")
    is_representative = col("row") == col("least.row")
    return rows.withColumns(
        {"component_id": col("least.doc_id"), "leads": is_representative}
    )


def _build_initial_regions(sets: DataFrame, percent: int, stage: Stage) -> DataFrame:
    """Assign sets to regions by prefix filtering, so that any two matching sets share a region.

    Order all shingles from most to least frequent. In each of two matching sets, at least
    ``percent`` of the shingles come at or before their rarest shared shingle. Each set is therefore
    assigned only to the regions of the shingles at least that far down its own list, which rarely
    include widely shared passages. Shingles that first occur in the same node share a region.
    """
    postings = sets.select("node", "n_shingles", explode("shingles").alias("shingle"))
    min_node = F.min("node").alias("region")
    frequencies = postings.groupBy("shingle").agg(count("*").alias("holders"), min_node)
    shared = postings.join(stage(frequencies.where(col("holders") > 1)), "shingle")
    region_counts = shared.groupBy("node", "n_shingles", "holders", "region").count()
    window = Window.partitionBy("node").orderBy(desc("holders"), "region")
    meets_threshold = 100 * F.sum("count").over(window) >= percent * col("n_shingles")
    assignments = region_counts.withColumn("deep", meets_threshold).where("deep")
    return assignments.select("region", "node", "n_shingles").distinct()
