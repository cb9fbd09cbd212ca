"""Pipeline from raw documents to training batches: quality filtering, deduplication and packing.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from lakeweir.functions.columns import quote_identifiers
from lakeweir.llm import corpus
from lakeweir.llm.jaccard_join import drop_near_duplicates
from lakeweir.llm.line_dedup import dedup_lines
from lakeweir.llm.packing import pack_documents
from lakeweir.llm.quality_model import filter_by_quality_score
from lakeweir.llm.quality_rules import filter_by_quality_rules
from lakeweir.workspace import materialize, staging


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base or learned rules, including null and empty texts."""
    return filter_by_quality_rules(docs, corpus.train_corpus_rules(spark, sf_dir))


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text.

    The model is trained on the unfiltered corpus because few low-quality examples pass the rules.
    """
    return filter_by_quality_score(docs, corpus.train_corpus_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also occur under a lower ``doc_id``, and recompute ``n_chars``.

    No rows are dropped. Text becomes empty if it was null or all of its lines are removed.
    """
    metadata = struct(
        *(docs[name] for name in quote_identifiers(docs.drop("text").columns))
    )
    deduped = dedup_lines(docs.select("doc_id", "text", metadata.alias("others")))
    df = deduped.select("others.*", "text").withColumn(
        "n_chars", length("text").cast("bigint")
    )
    return df.select(*quote_identifiers(docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster, and all documents with no words."""
    return drop_near_duplicates(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into batches. Null or empty text yields only the end token."""
    return pack_documents(docs, corpus.load_training_tokenizer(spark))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result.

    Each stage's output is written to the shared directory as Parquet and read by the next stage.
    """
    docs = corpus.table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_transform) = STAGES
    with staging() as stage:
        for _, transform in cleaning_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir))
