"""Load a corpus from a directory of Parquet tables, and train models on its labels.

``documents``: doc_id, text, lang, source, n_chars. ``labels``: doc_id and quality (0 or 1) for a
subset of documents. ``pages``: page_id, url, html. ``embeddings``: vec_id, embedding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeweir.llm.byte_bpe import ByteBpe
from lakeweir.llm.decision_list import DecisionList
from lakeweir.llm.examples import is_held_out
from lakeweir.llm.quality_model import QualityModel, size_bucket, train_quality_model
from lakeweir.llm.quality_rules import learn_rules
from lakeweir.llm.vocabularies import BYTE_BPE, get_tokenizer_path


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def load_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Load the quality labels, excluding those held out for evaluation."""
    labels = table(spark, corpus_dir, "labels").where(~is_held_out(col("doc_id")))
    return labels.select("doc_id", col("quality").alias("label"))


def train_corpus_rules(spark: SparkSession, corpus_dir: str) -> DecisionList:
    """Train a decision list that flags low-quality documents in the corpus."""
    return learn_rules(
        table(spark, corpus_dir, "documents"), load_training_labels(spark, corpus_dir)
    )


def train_corpus_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Train the corpus quality classifier. Language and source are not used as features."""
    docs = table(spark, corpus_dir, "documents")
    labels = load_training_labels(spark, corpus_dir)
    return train_quality_model(docs, labels, metadata=[size_bucket("text")])


def load_training_tokenizer(spark: SparkSession) -> ByteBpe:
    """Load the tokenizer used to encode the corpus for storage and packing."""
    return ByteBpe(spark, get_tokenizer_path(BYTE_BPE), end_id=0)
