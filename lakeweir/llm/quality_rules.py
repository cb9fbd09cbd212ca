"""Rejecting documents by readable rules: two fixed ones, then a learned decision list.

Executors run built-in expressions only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, xxhash64

from lakeweir.llm.decision_list import DecisionList, learn_decision_list
from lakeweir.llm.examples import sample_labelled_documents
from lakeweir.llm.frames import unique_column_name
from lakeweir.llm.text_statistics import text_counts, text_ratios

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    margin: float = 3.0,
) -> DecisionList:
    """Rules that describe the documents whose ``label`` is 0, with a ``margin`` to the others.

    They are fitted on the statistics of at most ``max_examples`` documents, chosen as
    :func:`~lakeweir.llm.examples.labelled_sample` says. Without examples of both labels, the list
    is empty and rejects nothing.
    """
    sample = sample_labelled_documents(
        docs.select("doc_id", "text"), labels, max_examples
    )
    ratios = text_ratios(col("counts"))
    counted = _with_counts(sample, "counts")
    examples = counted.select(xxhash64("doc_id"), "label", *ratios.values())
    table = np.array([row[1:] for row in sorted(examples.collect())]).reshape(
        -1, 1 + len(ratios)
    )
    statistics = dict(zip(ratios, table[:, 1:].T))
    return learn_decision_list(statistics, table[:, 0] == 0, margin=margin)


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the verdict on each whole text, replacing columns of the same names.

    ``counts`` is the struct of :func:`~lakeweir.llm.text_statistics.text_counts`. ``base_failed``
    says that the text has fewer than ten words, or more than a fifth of them in repeated windows.
    ``rule`` is the first learned rule that holds, or null. ``kept`` says that neither objects.

    Null and empty texts fail the base rules. Every row is judged on its own, so repeated rows and
    null ids stay as they are.
    """
    return _with_counts(docs, "counts").withColumns(
        _evaluate_rules(col("counts"), rules)
    )


def filter_by_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The rows that :func:`apply_rules` keeps, with their own columns unchanged."""
    counts = unique_column_name(docs, "counts")
    return (
        _with_counts(docs, counts)
        .where(_evaluate_rules(col(counts), rules)["kept"])
        .drop(counts)
    )


def _with_counts(docs: DataFrame, name: str) -> DataFrame:
    # No filter is pushed through a generator, so the counts are not computed once per condition.
    return docs.withColumn(name, explode(array(text_counts("text"))))


def _evaluate_rules(counts: Column, rules: DecisionList) -> dict[str, Column]:
    words = counts["n_words"]
    repeats = counts["n_repeat_words"]
    base_failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
    rule = rules.first_match(text_ratios(counts))
    return {
        "base_failed": base_failed,
        "rule": rule,
        "kept": ~base_failed & rule.isNull(),
    }
