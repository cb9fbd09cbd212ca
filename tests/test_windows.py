"""Tests that sliced windows match standard window results regardless of slice size."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from lakeweir.operators.latest import latest_per_key
from lakeweir.operators.versions import build_scd2_history
from lakeweir.operators.windows import MAX_SLICE_BOUNDARIES, SlicedWindow
from tests.support import multiset, create_df, plan_of

SCHEMA = "key string, at int, id int, value int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate skewed rows: about a third share one key, and all columns except id have nulls."""
    rng = random.Random(5)
    keys = ["hot"] * 4 + [None, None, "", "a", "b", "c", "d", "e"]
    return [
        (
            rng.choice(keys),
            rng.choice([None, *range(20)]),
            n,
            rng.choice([None, 1, 1, -7]),
        )
        for n in range(600)
    ]


def group_sorted_rows(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1], row[2])):
        groups[row[0]].append(row)
    return list(groups.values())


@pytest.mark.parametrize("slice_rows", [7, 1000])
def test_row_number_and_lag(spark, rows, slice_rows):
    changes_df = create_df(spark, SCHEMA, *rows)
    window = SlicedWindow.over(changes_df, ["key"], ["at", "id"], slice_rows=slice_rows)
    result_df = (
        window.row_number("n", descending=True).lag("previous", col("value")).result()
    )

    assert multiset(result_df) == multiset(
        (*row, len(group) - n, group[n - 1][3] if n else None)
        for group in group_sorted_rows(rows)
        for n, row in enumerate(group)
    )


def test_running_sum_and_min_without_partition_keys(spark, rows):
    window = SlicedWindow.over(
        create_df(spark, SCHEMA, *rows), [], ["id"], slice_rows=9
    )
    with_sum = window.running_sum("total", col("id"))
    with_sum_and_min = with_sum.running_min("next", col("at"), descending=True)

    totals = accumulate(row[2] for row in rows)
    assert multiset(with_sum_and_min.result()) == multiset(
        (
            *row,
            total,
            min(
                (later_row[1] for later_row in rows[n:] if later_row[1] is not None),
                default=None,
            ),
        )
        for n, (row, total) in enumerate(zip(rows, totals))
    )


def test_hot_key_is_split_across_slices(spark, rows):
    window = SlicedWindow.over(
        create_df(spark, SCHEMA, *rows), ["key"], ["at", "id"], slice_rows=10
    )
    slice_sizes = [
        row["count"] for row in window.rows.groupBy("key", "_slice").count().collect()
    ]

    assert max(slice_sizes) < len(rows) / 8


def test_slice_lookup_can_be_planned_at_max_depth(spark):
    row_count = MAX_SLICE_BOUNDARIES // 3
    changes_df = spark.range(row_count).selectExpr("'hot' AS key", "id")
    numbered_df = (
        SlicedWindow.over(changes_df, ["key"], ["id"], slice_rows=1)
        .row_number("n")
        .result()
    )

    assert numbered_df.where("n = id + 1").count() == row_count


def test_scd2_history_across_slices(spark, rows):
    changes_df = create_df(spark, SCHEMA, *rows)
    scd2_df = build_scd2_history(
        changes_df, ["key"], "id", ["value"], col("value") == -7, slice_rows=5
    )

    expected = []
    for key in {row[0] for row in rows}:
        history = [(row[2], row[3]) for row in rows if row[0] == key]
        versions = [
            change
            for n, change in enumerate(history)
            if n == 0 or change[1] != history[n - 1][1]
        ]
        ends = [start for start, _ in versions[1:]] + [None]
        expected += [
            (key, start, end, value)
            for (start, value), end in zip(versions, ends)
            if value != -7
        ]
    assert multiset(scd2_df) == multiset(expected)


def test_latest_per_key_returns_one_full_record_per_key(spark, rows):
    latest_df = latest_per_key(
        create_df(spark, SCHEMA, *rows).repartition(3), ["key"], ["at", "id"]
    )

    assert multiset(latest_df) == multiset(
        group[-1] for group in group_sorted_rows(rows)
    )
    assert "row_number(), 1, Partial" in plan_of(
        latest_df
    ), "hot keys must shrink before the shuffle"
