"""Tests for the factorisation machine and the quality classifier built on it."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from lakeweir.llm import corpus
from lakeweir.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from lakeweir.llm.quality_model import filter_by_quality_score, train_quality_model
from lakeweir.llm.queries import quality_scores
from tests.llm.support import EDGE_CASE_DOCS, documents, random_text, sample_rows
from tests.support import multiset, data_folder, create_df

LABELS_SCHEMA = "doc_id bigint, label int"


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=30), rng.normal(size=(30, 4)))
    features = rng.permutation(30)[:13]
    values = rng.normal(size=13)

    def compute_pairwise_logit(indices: range) -> float:
        interactions = sum(
            model.factors[features[a]]
            @ model.factors[features[b]]
            * values[a]
            * values[b]
            for a, b in combinations(indices, 2)
        )
        return (
            model.bias
            + model.weights[features[indices]] @ values[indices]
            + interactions
        )

    logits = model.logits(SparseRows(features, values, np.array([0, 1, 13])))
    assert logits == pytest.approx(
        [compute_pairwise_logit(range(1)), compute_pairwise_logit(range(1, 13))]
    )


def test_learns_xor_through_feature_interactions():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([0, 1, 1, 0])
    model = fit_factorization_machine(rows, labels, n_features=4, rank=4, steps=400)

    assert model.probabilities(rows) == pytest.approx(labels, abs=0.1)


def test_held_out_labels_are_predicted_and_excluded_from_training(spark):
    sample_dir = data_folder("sf0.01")
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}

    assert sorted(scores) == sorted(
        doc_id for (doc_id,) in sample_rows("documents", "doc_id")
    )
    for row in scores.values():
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = sample_rows("labels", "doc_id", "quality")
    is_correct = [
        scores[n].predicted == label for n, label in labels if scores[n].held_out
    ]
    assert np.mean(is_correct) > 0.97
    training_labels = corpus.load_training_labels(spark, sample_dir).collect()
    assert training_labels and not any(
        scores[row.doc_id].held_out for row in training_labels
    )


def test_learns_interactions_between_words_and_metadata(spark):
    rows = [
        (n, f"{random_text(n, 3)}{(' apple', ' melon')[n % 2] * 9}") for n in range(200)
    ]
    docs = documents(spark, rows).withColumn(
        "shop", expr("if(doc_id % 4 < 2, 'a', NULL)")
    )
    true_labels = {n: int(n % 4 in (0, 3)) for n in range(200)}
    labels = create_df(spark, LABELS_SCHEMA, *list(true_labels.items())[:160])
    model = train_quality_model(docs, labels, metadata=[col("shop")], steps=900)
    filtered_df = filter_by_quality_score(docs.where("doc_id >= 160"), model, 0.5)

    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in range(160, 200) if true_labels[n]
    }


def test_edge_case_scores_are_independent_of_partitioning(spark):
    docs = documents(spark, EDGE_CASE_DOCS, "label", "categories", "score")
    labels = create_df(
        spark, LABELS_SCHEMA, (10, 0), (18, 0), (30, 1), (31, 1), (None, 1), (13, None)
    )

    def train_and_score(df):
        return df.select("text", train_quality_model(df, labels).score()).collect()

    scores = train_and_score(docs)
    assert multiset(scores) == multiset(train_and_score(docs.repartition(3))) and len(
        scores
    ) == len(EDGE_CASE_DOCS)
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[None] == dict(scores)[""]
    )


def test_end_of_long_text_affects_score(spark):
    model = corpus.train_corpus_model(spark, data_folder("sf0.001"))
    prefix = random_text(0, 20_000)
    docs = documents(spark, [(1, prefix), (2, prefix + " ####" * 50)])

    assert docs.select(model.score()).distinct().count() == 2


def test_score_defaults_to_one_half_without_training_data(spark):
    model = train_quality_model(documents(spark, []), create_df(spark, LABELS_SCHEMA))

    assert multiset(
        documents(spark, EDGE_CASE_DOCS[:4]).select(model.score())
    ) == multiset([(0.5,)] * 4)
    assert filter_by_quality_score(documents(spark, []), model).collect() == []
