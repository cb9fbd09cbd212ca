"""Tests for line deduplication and the leveled sorted runs that index previously seen lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from lakeweir.errors import CheckpointError
from lakeweir.llm.line_dedup import dedup_batch, dedup_lines
from lakeweir.llm.line_index import LineIndex
from tests.llm.support import EDGE_CASE_DOCS, ASCII_WHITESPACE, ascii_lower, documents
from tests.support import SKEW_JOIN_CONF, multiset, plan_of, session_settings

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def reference_line_dedup(rows) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(ASCII_WHITESPACE))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, lines in sorted(row for row in doc_lines if row[0] is not None):
        for line in lines:
            first_doc_ids.setdefault(normalize(line), doc_id)
    result = []
    for n, lines in doc_lines:
        retained_lines = [
            x
            for x in lines
            if n is None or len(normalize(x)) < 10 or first_doc_ids[normalize(x)] == n
        ]
        result.append(
            (n, "\n".join(retained_lines), len(lines), len(lines) - len(retained_lines))
        )
    return result


@pytest.mark.parametrize("batches", [1, 5])
def test_deduplication_matches_reference_for_any_batch_count(spark, batches):
    lines = [
        "Ten chars!",
        " \tTEN CHARS!\r",
        "nine char",
        "é" * 9,
        "É" * 10,
        "é" * 10,
        "",
    ]
    rng = random.Random(0)
    line_pool = [*lines, *(f"shared line {n}" for n in range(40))]
    rows = [(n, "\n".join(rng.choices(line_pool, k=6))) for n in range(100, 160)]
    rows += [
        *EDGE_CASE_DOCS,
        (None, lines[0]),
        (2, f"{lines[0]}\n{lines[1]}"),
        (999, EDGE_CASE_DOCS[9][1]),
    ]
    result_df = dedup_lines(
        documents(spark, rows, "own_keys", "n_lines", "key"), batches=batches
    )

    assert multiset(result_df.select(*RESULT_COLUMNS)) == multiset(
        reference_line_dedup(rows)
    )
    assert multiset(result_df.select("own_keys", "key").distinct()) == multiset(
        [("mine", "mine")]
    )


def test_runs_are_compacted_by_level_and_replay_is_idempotent(spark, tmp_path):
    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path / "line index"), fanout=2, buckets=2)

    rows = [
        (n, f"in every batch\nbatch number {n}\nbatch number {n // 2}")
        for n in range(5)
    ]
    results = [
        dedup_batch(documents(spark, [row]), open_index(), n)
        for n, row in enumerate(rows)
    ]

    assert [tuple(df.first()) for df in results] == reference_line_dedup(rows)
    runs_per_level = [
        list(map(len, open_index().levels(batch_id))) for batch_id in range(5)
    ]
    assert runs_per_level == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    assert multiset(
        dedup_batch(documents(spark, [rows[2]]), open_index(), 2)
    ) == multiset(results[2])
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]
    with pytest.raises(CheckpointError):
        dedup_batch(documents(spark, rows), open_index(), 7)


def test_sort_merge_join_does_not_shuffle_bucketed_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    keys_df = spark.range(90).selectExpr("unhex(md5(bin(id))) AS key", "id AS doc_id")
    for batch_id in range(2):
        index.add(batch_id, keys_df.where(col("doc_id") % 3 == batch_id))
    unseen_df = index.unseen(2, keys_df)
    plan = plan_of(unseen_df)

    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert plan.count("Exchange") == 1
    assert unseen_df.count() == 30


@pytest.mark.parametrize("hot_id", ["NULL", "7"])
def test_skewed_doc_id_is_split_across_tasks(spark, hot_id):
    docs_df = spark.range(0, 30_000, 1, 8).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id",
        "concat('in every document', char(10), 'line number ', id % 50) AS text",
        "sha2(string(id), 256) AS source",
    )
    with session_settings(spark, SKEW_JOIN_CONF):
        result_df = dedup_lines(docs_df, batches=1)
        actual = [[row[name] for name in RESULT_COLUMNS] for row in result_df.collect()]

    assert "skew=true" in plan_of(result_df)
    assert multiset(actual) == multiset(
        reference_line_dedup(docs_df.select("doc_id", "text").collect())
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).select(*RESULT_COLUMNS).collect() == []
