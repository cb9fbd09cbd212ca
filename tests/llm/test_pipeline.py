"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCS, documents, sample_rows, split_words
from tests.support import multiset, data_folder

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def with_corpus_columns(docs):
    lang = lit(None).cast("string")
    n_chars = length("text").cast("bigint")
    return docs.withColumns({"lang": lang, "source": lit("web"), "n_chars": n_chars})


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    sample_dir = data_folder("sf0.01")
    texts = dict(sample_rows("documents", "doc_id", "text"))
    labels = dict(sample_rows("labels", "doc_id", "quality"))
    high_quality_ids = [
        n for n, label in labels.items() if label and len(split_words(texts[n])) >= 200
    ]
    # Build a new line from corpus vocabulary, an exact duplicate, and a near-duplicate (one extra word).
    line = " ".join(reversed(split_words(texts[high_quality_ids[0]])))
    injected_texts = {9_001: line, 9_002: line, 9_003: f"{line} more"}
    docs = with_corpus_columns(documents(spark, (texts | injected_texts).items()))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    shutil.copy(f"{sample_dir}/labels.parquet", tmp_path)

    plan = corpus_pipeline.run(spark, str(tmp_path))
    token_counts = dict(plan.groupBy("doc_id").sum("n_tokens").collect())

    assert not [n for n, label in labels.items() if not label and n in token_counts]
    assert sum(n in token_counts for n in high_quality_ids) >= 0.97 * len(
        high_quality_ids
    )
    assert (
        token_counts[9_001] > 200
        and token_counts[9_002] == 1
        and 9_003 not in token_counts
    )


@pytest.mark.parametrize("name", STAGE_NAMES[:-1])
def test_cleaning_stage_preserves_columns_and_handles_edge_case_and_empty_input(
    spark, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    sample_dir = data_folder("sf0.001")
    colliding_columns = ("counts", "kept", "score", "n_lines", "others", "id", "a.b")
    docs = with_corpus_columns(documents(spark, EDGE_CASE_DOCS, *colliding_columns))
    result = stage(spark, docs, sample_dir)
    rows = result.collect()

    assert result.dtypes == docs.dtypes
    assert rows and not multiset(row[:1] for row in rows) - multiset(
        row[:1] for row in EDGE_CASE_DOCS
    )
    assert all(
        row.n_chars == (row.text and len(row.text)) or row.text == "" for row in rows
    )
    assert {row[column] for row in rows for column in colliding_columns} == {"mine"}
    assert stage(spark, docs.limit(0), sample_dir).collect() == []
