"""Tests for text statistics and the decision list learned from them."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from lakeweir.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from lakeweir.llm.examples import sample_labelled_documents
from lakeweir.llm.quality_rules import apply_rules, filter_by_quality_rules, learn_rules
from lakeweir.llm.queries import rule_verdicts
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    random_text,
    sample_rows,
    split_words,
)
from tests.support import multiset, data_folder, create_df, plan_of

LABELS_SCHEMA = "doc_id bigint, label int"


def reference_counts(text: str | None) -> dict[str, int]:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_lines": len(lines),
        "n_echoes": sum(a == b for a, b in zip(words, words[1:])),
    }


def test_counts_match_reference_on_edge_cases(spark):
    repetitive_texts = [
        "a b c d e x a b c d e f y b c d e f",
        "a " * 5,
        "a " * 6,
        "l\nl \nl\n \n ",
    ]
    rows = [*EDGE_CASE_DOCS, *enumerate(repetitive_texts)]
    verdicts = apply_rules(
        documents(spark, rows, "counts", "kept"), DecisionList()
    ).collect()

    assert multiset(row[:2] for row in verdicts) == multiset(rows)
    for row in verdicts:
        assert row.counts.asDict() == reference_counts(row.text)
        assert row.kept is not row.base_failed


def test_base_rules_at_threshold_boundaries(spark):
    def make_unique_words(count: int) -> str:
        return " ".join(f"w{n}" for n in range(count))

    repetitive_texts = [
        f"a b c d e {make_unique_words(count)} a b c d e" for count in (39, 40)
    ]
    texts = [make_unique_words(9), make_unique_words(10), *repetitive_texts, None]
    docs = documents(spark, enumerate(texts), "counts", "kept")

    assert multiset(filter_by_quality_rules(docs, DecisionList())) == multiset(
        docs.where("doc_id IN (1, 3)")
    )


def test_verdicts_match_held_out_labels_without_python_udfs(spark):
    result = rule_verdicts(spark, data_folder("sf0.01"))
    verdicts = {row.doc_id: row for row in result.collect()}

    for doc_id, text in sample_rows("documents", "doc_id", "text"):
        assert verdicts[doc_id][1:6] == tuple(reference_counts(text).values())[:5]
    is_correct = [
        verdicts[doc_id].kept == bool(quality)
        for doc_id, quality in sample_rows("labels", "doc_id", "quality")
        if zlib.crc32(b"%d" % doc_id) % 5 == 0 and not verdicts[doc_id].base_failed
    ]
    assert np.mean(is_correct) >= 0.97 and any(row.rule for row in verdicts.values())
    assert "Python" not in plan_of(result)


def test_filter_computes_counts_once(spark):
    rules = DecisionList((Rule((Condition("echo_share", True, 0.5),)),))
    docs = spark.read.parquet(f"{data_folder('sf0.001')}/documents.parquet")

    assert plan_of(filter_by_quality_rules(docs, rules)).count("concat_ws") == 1


def test_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    train, held_out = ({name: rng.random(3_000) for name in "abcd"} for _ in range(2))

    def compute_labels(features):
        return (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)

    model = learn_decision_list(
        train, compute_labels(train) ^ (rng.random(3_000) < 0.02)
    )
    predictions = np.any([rule.holds(held_out) for rule in model.rules], axis=0)

    assert (predictions == compute_labels(held_out)).mean() > 0.98
    rule_features = [
        {condition.statistic for condition in rule.conditions}
        for rule in model.rules[:2]
    ]
    assert sorted(rule_features, key=len) == [{"c"}, {"a", "b"}]


def test_margin_prefers_two_wide_margin_rules_to_one_narrow_margin_rule():
    rng = np.random.default_rng(0)
    group = np.arange(1_000) % 10
    features = {
        "near": rng.normal(size=1_000) + 5 * (group < 2),
        "a": group == 0,
        "b": group == 1,
    }
    features = {name: column.astype(float) for name, column in features.items()}

    def get_rule_features(margin: float) -> set[str]:
        rules = learn_decision_list(features, group < 2, margin=margin).rules
        return {condition.statistic for rule in rules for condition in rule.conditions}

    assert "near" in get_rule_features(0) and get_rule_features(2) == {"a", "b"}


def test_reports_first_matching_rule(spark):
    high_x = Condition("x", True, 5.0)
    low_y = Condition("y", False, 1.0)
    rules = DecisionList((Rule((high_x, low_y)), Rule((high_x,))))
    df = create_df(spark, "x int, y int", (6, 1), (6, 2), (5, 0))
    matches = df.select(rules.first_match({"x": col("x"), "y": col("y")})).collect()

    assert [row[0] for row in matches] == ["x > 5 AND y <= 1", "x > 5", None]


def test_sample_is_bounded_and_excludes_null_and_conflicting_labels(spark):
    docs = documents(
        spark, [*((n, random_text(n, 12)) for n in range(9)), (1, "zz"), (None, "x")]
    )
    valid_labels = [(1, 1), (1, 1), (5, 0), (6, 1)]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        *valid_labels,
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (99, 0),
    )

    assert multiset(
        sample_labelled_documents(docs, labels, 10).drop("text")
    ) == multiset(set(valid_labels))
    assert sample_labelled_documents(docs, labels, 2).count() == 2


@pytest.mark.parametrize(
    "rows, labelled", [([], []), (EDGE_CASE_DOCS, [(10, 0), (30, 0)])]
)
def test_learns_no_rules_without_both_classes(spark, rows, labelled):
    docs = documents(spark, rows, "label")
    rules = learn_rules(docs, create_df(spark, LABELS_SCHEMA, *labelled))

    assert rules == DecisionList() and apply_rules(docs, rules).count() == len(rows)
