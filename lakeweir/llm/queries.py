"""Queries that run each operator on a full corpus table and report results with checksums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
)

from lakeweir.llm import corpus
from lakeweir.llm.arrays import TOKEN
from lakeweir.llm.examples import is_held_out
from lakeweir.llm.jaccard_join import group_near_duplicates
from lakeweir.llm.lexicon_bpe import LexiconBpe
from lakeweir.llm.line_dedup import dedup_lines
from lakeweir.llm.main_text import extract_main_text
from lakeweir.llm.neighbours import nearest_neighbours
from lakeweir.llm.packing import pack_documents
from lakeweir.llm.quality_model import MIN_QUALITY_SCORE
from lakeweir.llm.quality_rules import apply_rules
from lakeweir.llm.sharding import assign_shards, record_size
from lakeweir.llm.token_store import TokenStore
from lakeweir.llm.vocabularies import WORD_BPE, get_tokenizer_path
from lakeweir.workspace import materialize, new_temp_path

SHARDS = 24
NEIGHBOURS = 10
QUERY_SAMPLE_INTERVAL = 100


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = corpus.train_corpus_model(spark, sf_dir).score().alias("score")
    docs = corpus.table(spark, sf_dir, "documents")
    scored = docs.select("doc_id", is_held_out(col("doc_id")).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as compressed token shards, then read back and checksum each document."""
    store = TokenStore(spark, new_temp_path(spark, "tokens"))
    store.write(
        corpus.table(spark, sf_dir, "documents"), corpus.load_training_tokenizer(spark)
    )
    return store.documents(ids_crc32=crc32("ids"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(corpus.table(spark, sf_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars)


def training_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the length bucket, batch and slot of every sequence in the corpus."""
    docs = corpus.table(spark, sf_dir, "documents")
    return pack_documents(docs, corpus.load_training_tokenizer(spark))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all vectors for the 10 nearest neighbours of those whose id is a multiple of 100."""
    vectors = corpus.table(spark, sf_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS)


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text counts, pass/fail flags and first matching learned rule."""
    docs = corpus.table(spark, sf_dir, "documents")
    evaluated = apply_rules(docs, corpus.train_corpus_rules(spark, sf_dir))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    count_cols = [f"counts.{name}" for name in count_fields]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, contiguous by ``doc_id``."""
    docs = corpus.table(spark, sf_dir, "documents")
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    tiebreaker = monotonically_increasing_id().alias("copy")
    records = materialize(
        docs.select("doc_id", record_size("text").alias("size"), checksum, tiebreaker)
    )
    order_by = [col(name) for name in ("doc_id", "text_crc32", "size", "copy")]
    sharded = assign_shards(records, SHARDS, col("size"), order_by)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    deduped = dedup_lines(corpus.table(spark, sf_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate group."""
    return group_near_duplicates(corpus.table(spark, sf_dir, "documents"))


def lexicon_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word-BPE token count and hashes of its token ids and decoded text."""
    docs = corpus.table(spark, sf_dir, "documents")
    bpe = LexiconBpe.for_corpus(docs, get_tokenizer_path(WORD_BPE))
    return docs.select("doc_id", bpe.encode_and_decode("text").alias("coded")).select(
        "doc_id",
        (octet_length("coded.ids") / TOKEN.itemsize).cast("bigint").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
