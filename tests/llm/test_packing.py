"""Tests for length bucketing and batch packing."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeweir.llm import corpus
from lakeweir.llm.arrays import TOKEN
from lakeweir.llm.packing import (
    optimal_bucket_boundaries,
    pack_documents,
    build_padded_batches,
    plan_batches,
)
from lakeweir.llm.queries import training_batches
from lakeweir.llm.vocabularies import BYTE_BPE
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    reference_token_ids,
    random_text,
    sample_rows,
)
from tests.support import multiset, data_folder, create_df

LENGTHS_SCHEMA = "doc_id bigint, n_tokens int"


def padded_total(histogram, boundaries) -> int:
    return sum(
        count * min(n for n in boundaries if n >= length)
        for length, count in histogram.items()
    )


def expected_spans(lengths, max_length: int):
    return multiset(
        (doc_id, start, min(max_length, length - start))
        for doc_id, length in lengths
        for start in range(0, length or 0, max_length)
    )


def assert_full_batches(plan, token_budget: int) -> None:
    """Assert that batch IDs are consecutive and only a bucket's last batch may be partial."""
    batches = defaultdict(list)
    for row in plan:
        batches[row.batch].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, rows in batches.items():
        (length,) = {row.padded_length for row in rows}
        is_last = (
            batch_id + 1 == len(batches)
            or batches[batch_id + 1][0].bucket != rows[0].bucket
        )
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert (
            max(row.n_tokens for row in rows) <= length
            and len(rows) * length <= token_budget
        )
        assert is_last or len(rows) == token_budget // length


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=9),
    st.data(),
)
def test_bucket_boundaries_minimise_padding(histogram, data):
    n_buckets = data.draw(st.integers(1, 5))
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = optimal_bucket_boundaries(histogram, n_buckets)

    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert padded_total(histogram, boundaries) == min(
        padded_total(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_packs_all_corpus_tokens_with_low_padding_overhead(spark):
    doc_ids, texts = zip(*sample_rows("documents", "doc_id", "text", size="sf0.001"))
    lengths = zip(
        doc_ids, (len(ids) + 1 for ids in reference_token_ids(BYTE_BPE, texts))
    )
    plan = training_batches(spark, data_folder("sf0.001")).collect()

    assert multiset(row[:3] for row in plan) == expected_spans(lengths, 2048)
    assert_full_batches(plan, 65_536)
    assert sum(row.n_tokens for row in plan) > 0.9 * sum(
        row.padded_length for row in plan
    )


def test_fills_batches_with_skewed_lengths_duplicates_and_nulls(spark):
    rng = random.Random(0)
    rows = [(n, rng.randrange(1, 90)) for n in range(300)] + [(7, 5)] * 200
    rows += [(None, 64), (None, 64), (1, None), (2, 0), (3, 2_000)]
    options = {"max_length": 32, "buckets": 3, "token_budget": 100}
    plan = plan_batches(create_df(spark, LENGTHS_SCHEMA, *rows), **options).collect()

    assert multiset(row[:3] for row in plan) == expected_spans(rows, 32)
    assert_full_batches(plan, 100)
    boundaries = optimal_bucket_boundaries(Counter(row.n_tokens for row in plan), 3)
    assert all(
        row.padded_length == min(n for n in boundaries if n >= row.n_tokens)
        for row in plan
    )
    assert multiset(plan) == multiset(
        plan_batches(create_df(spark, LENGTHS_SCHEMA, *rows[::-1]), **options)
    )


def test_packs_edge_case_documents_without_truncation(spark):
    doc_ids, texts = zip(*EDGE_CASE_DOCS)
    lengths = zip(
        doc_ids, (len(ids) + 1 for ids in reference_token_ids(BYTE_BPE, texts))
    )
    docs = documents(spark, EDGE_CASE_DOCS, "n_tokens", "bucket", "rank")
    plan = pack_documents(docs, corpus.load_training_tokenizer(spark)).collect()

    assert multiset(row[:3] for row in plan) == expected_spans(lengths, 2048)


def test_padded_batches_contain_planned_token_ids(spark):
    texts = [random_text(n, 3 * n) for n in range(12)]
    tokenizer = corpus.load_training_tokenizer(spark)
    docs = documents(spark, enumerate(texts))
    ids = reference_token_ids(BYTE_BPE, texts)
    plan = pack_documents(docs, tokenizer, max_length=24, buckets=2, token_budget=72)
    tokens = docs.withColumn("ids", tokenizer.ids("text"))
    batches = {
        row.batch: row
        for row in build_padded_batches(plan, tokens, pad_id=50_256).collect()
    }

    for row in plan.collect():
        span_ids = [*ids[row.doc_id], 0][row.token_start :][: row.n_tokens]
        padded_ids = np.frombuffer(batches[row.batch].ids[row.slot], TOKEN).tolist()
        assert padded_ids == span_ids + [50_256] * (row.padded_length - len(span_ids))
        assert batches[row.batch].lengths[row.slot] == len(span_ids)


def test_handles_empty_input_and_rejects_budget_below_max_length(spark):
    assert plan_batches(create_df(spark, LENGTHS_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        plan_batches(create_df(spark, LENGTHS_SCHEMA), max_length=9, token_budget=8)
