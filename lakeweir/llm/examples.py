"""Holdout splitting and sampling of labelled documents for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct, xxhash64

FOLDS = 5

_EXTRA_SAMPLE_IDS = 100


def is_held_out(doc_id: Column) -> Column:
    """Check whether an id is in the 20% evaluation holdout. Null ids are never held out."""
    return coalesce(crc32(doc_id.cast("string")) % FOLDS == 0, lit(False))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` labelled documents by id hash, and attach their ``label``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null ids, null labels and ids with
    conflicting labels are excluded. Documents are deduplicated by id, keeping the minimum row.
    """
    valid_labels = (
        labels.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("label").cast("int").alias("label"), F.max("label").alias("greatest")
        )
        .where(col("label") == col("greatest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Pre-filter by hash so that only likely candidates reach the task that applies the limit.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = valid_labels.where(
        sample_key * valid_labels.count() <= 2 * max_docs + _EXTRA_SAMPLE_IDS
    )
    sampled = (
        candidates.select("doc_id", "label")
        .orderBy(sample_key, "doc_id")
        .limit(max_docs)
    )
    inputs = struct(*(name for name in docs.columns if name != "doc_id"))
    grouped = docs.join(broadcast(sampled), "doc_id").groupBy("doc_id", "label")
    return grouped.agg(F.min(inputs).alias("inputs")).select(
        "doc_id", "label", "inputs.*"
    )
