"""Tests that VersionHistory matches a reference implementation and limits scans and shuffles."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace

import pytest

from lakeweir.operators.windows import SLICE_ROWS
from lakeweir.plans.history import VersionHistory
from lakeweir.sinks.table import Table
from tests.support import (
    NO_BROADCAST_CONF,
    multiset,
    create_df,
    session_settings,
    collect_stage_metrics,
)

SCHEMA = "key int, at int, line int, op string, units int"


@pytest.fixture
def history(spark, tmp_path) -> VersionHistory:
    versions, journal = (
        Table(spark, str(tmp_path / name)) for name in ("versions", "journal")
    )
    return VersionHistory(
        versions, journal, ["key"], "at", ["line"], ["units"], "op = 'D'"
    )


def expected_versions(changes: list[tuple]) -> list[tuple]:
    states_by_key, versions = defaultdict(dict), []
    for key, changed_at, _, op, units in sorted(changes, key=lambda change: change[2]):
        if None not in (key, changed_at):
            states_by_key[key][changed_at] = "deleted" if op == "D" else units
    for key, states_by_time in states_by_key.items():
        events = sorted(states_by_time.items())
        transitions = [
            event
            for i, event in enumerate(events)
            if i == 0 or event[1] != events[i - 1][1]
        ]
        end_times = [changed_at for changed_at, _ in transitions[1:]] + [None]
        versions += [
            (key, valid_from, valid_to, units)
            for (valid_from, units), valid_to in zip(transitions, end_times)
        ]
    return [version for version in versions if version[3] != "deleted"]


def test_handles_skewed_keys_ties_nulls_duplicates_and_empty_batches(spark, history):
    rng = random.Random(11)
    history = replace(history, slice_rows=20)
    times = [None, *range(40)]
    ops = [None, "U", "U", "D"]
    units = [None, 1, 1, 2]
    # Key 0 is hot in the first batch only, key 1 in the second only, and key 2 in both.
    keys = [0, 2, None] * 50 + [*range(10)] * 5 + [1, 2, None] * 50 + [*range(10)] * 5
    changes = [
        (key, rng.choice(times), line, rng.choice(ops), rng.choice(units))
        for key, line in zip(keys, rng.sample(range(400), 400))
    ]
    first_batch = [
        *changes[:200],
        *changes[140:160],
        (20, 1, 1, "U", 5),
        (21, 1, 1, "U", 5),
    ]
    second_batch = [*changes[190:], (20, 1, 2, "D", 5)]

    with session_settings(spark, NO_BROADCAST_CONF):
        for batch in ([], first_batch, second_batch, []):
            history.apply(create_df(spark, SCHEMA, *batch))
    assert multiset(history.versions.read()) == multiset(
        expected_versions(first_batch + second_batch)
    )


def test_unskewed_changes_are_scanned_twice_and_shuffled_once_after_journal_append(
    spark, history
):
    num_rows = 2 * SLICE_ROWS
    columns = ["id div 10 AS key", "id AS at", "id AS line", "'U' AS op", "id AS units"]
    stages = collect_stage_metrics(
        spark, lambda: history.apply(spark.range(num_rows).selectExpr(*columns))
    )

    # Appending to the journal reads the batch once and shuffles it once.
    assert sum(stage.inputRecords() for stage in stages) < 3.5 * num_rows
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.5 * num_rows
    assert history.versions.read().count() == num_rows


def test_single_change_to_long_history_is_processed_in_parallel(spark, history):
    history = replace(history, slice_rows=50)
    history.apply(
        create_df(spark, SCHEMA, *[(1, n, n, "U", n) for n in range(1, 2_000)])
    )

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        history.apply(create_df(spark, SCHEMA, (1, 0, 0, "U", 0)))
    commit = history.versions.log.read()
    written_df = history.versions.folders.read_rows([commit.added], commit.definition)
    rows_per_file = multiset(written_df.selectExpr("input_file_name()")).values()
    assert sum(rows_per_file) == 2_000 and max(rows_per_file) < 1_000
