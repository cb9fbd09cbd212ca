"""Tests for snapshot lineage and snapshot table reads."""

from __future__ import annotations

from datetime import datetime

import pytest

from lakeweir.errors import CheckpointError
from lakeweir.operators.bounded import MAX_COLLECT_ROWS
from lakeweir.sources.lineage import MAX_IN_MEMORY_LINKS, Ancestry
from lakeweir.sources.snapshots import SnapshotTable
from lakeweir.sources.tables import LAST_PROCESSED_SNAPSHOT_KEY, TableSource
from tests.support import SKEW_JOIN_CONF, multiset, create_df, plan_of, session_settings

SNAPSHOTS_SCHEMA = "snapshot_id bigint, parent_id bigint, commit_kind string"
HISTORY_SCHEMA = "snapshot_id bigint, made_current_at timestamp_ntz"
ROWS_SCHEMA = "name string, added_in bigint, removed_in bigint"


def create_snapshot_table(
    spark, links: dict, history: list[int], *rows: tuple
) -> SnapshotTable:
    snapshots_df = create_df(
        spark, SNAPSHOTS_SCHEMA, *[(*link, "append") for link in links.items()]
    )
    history_rows = [
        (snapshot_id, datetime(2025, 3, day))
        for day, snapshot_id in enumerate(history, 1)
    ]
    return SnapshotTable(
        create_df(spark, ROWS_SCHEMA, *rows),
        snapshots_df,
        create_df(spark, HISTORY_SCHEMA, *history_rows),
    )


@pytest.fixture
def rolled_back(spark) -> SnapshotTable:
    rows = [
        ("first", 9, None),
        ("kept", 9, 5),
        ("withdrawn", 5, None),
        ("last", 7, None),
    ]
    return create_snapshot_table(spark, {9: None, 5: 9, 7: 9}, [9, 5, 9, 7], *rows)


@pytest.mark.parametrize("walk_limit", [0, MAX_IN_MEMORY_LINKS])
@pytest.mark.parametrize(
    ("links", "expected"),
    [
        ({1: 8, 8: 3, 3: 77, 2: 1}, [(1, 0, 0), (8, 1, 1), (3, 2, 2), (77, 3, 3)]),
        ({1: 8, 8: 3, 3: 8}, [(1, 0, 0), (8, 1, 1), (3, 2, 1)]),
    ],
)
def test_lineage_stops_at_missing_parent_or_cycle(spark, walk_limit, links, expected):
    ancestry = Ancestry(create_snapshot_table(spark, links, []).snapshots, walk_limit)

    assert multiset(ancestry.lineage(1)) == multiset(expected)


def test_snapshots_in_cycle_contain_same_rows(spark):
    table = create_snapshot_table(
        spark, {1: 8, 8: 3, 3: 8}, [1], ("a", 3, 1), ("b", 8, None), ("c", 3, 8)
    )

    row_counts_df = table.describe_lineage(1).select("snapshot_id", "table_rows")
    assert multiset(row_counts_df) == multiset([(1, 1), (8, 2), (3, 2)])


@pytest.mark.parametrize("most_listed", [0, MAX_COLLECT_ROWS])
def test_rollback_reverts_inserts_and_deletes(rolled_back, most_listed):
    def collect_names(df) -> set[str]:
        return {row.name for row in df.collect()}

    rolled_back.most_listed = most_listed
    assert collect_names(rolled_back.read()) == {"first", "kept", "last"}
    assert collect_names(rolled_back.as_of(datetime(2025, 3, 2)).read()) == {
        "first",
        "withdrawn",
    }
    assert collect_names(rolled_back.as_of(datetime(2025, 2, 1)).read()) == set()
    assert collect_names(rolled_back.read_withdrawn()) == {"withdrawn"}
    assert multiset(rolled_back.net_changes(5, 7)) == multiset(
        [("kept", "insert"), ("last", "insert"), ("withdrawn", "delete")]
    )


def test_long_lineage_uses_skew_joins_for_first_commit_and_never_removed_rows(spark):
    empty_table = create_snapshot_table(
        spark, {n: n - 1 or None for n in range(1, 41)}, [40]
    )
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "sha2(string(id), 256) AS name",
        "if(id % 2 = 0, 1L, id % 39 + 2) AS added_in",
        "if(id % 10 = 0, 40L, NULL) AS removed_in",
    )
    list_based_table = SnapshotTable(
        skewed_df, empty_table.snapshots, empty_table.history
    )
    join_based_table = SnapshotTable(
        skewed_df, empty_table.snapshots, empty_table.history, most_listed=10
    )
    with session_settings(spark, SKEW_JOIN_CONF):
        for read in (SnapshotTable.read, lambda table: table.net_changes(20, 40)):
            result_df = read(join_based_table)

            assert multiset(result_df) == multiset(read(list_based_table))
            assert plan_of(result_df).count("Join(skew=true)") == 2


def test_checkpoint_on_rolled_back_snapshot_requires_follow_rollbacks(rolled_back):
    with pytest.raises(CheckpointError):
        next(TableSource(rolled_back).batches({LAST_PROCESSED_SNAPSHOT_KEY: 5}))

    (batch,) = TableSource(rolled_back, follow_rollbacks=True).batches(
        {LAST_PROCESSED_SNAPSHOT_KEY: 5}
    )
    assert (multiset(batch.rows), batch.position) == (
        multiset([("last", 7)]),
        {LAST_PROCESSED_SNAPSHOT_KEY: 7},
    )


def test_empty_history_yields_no_batches(spark):
    assert (
        list(
            TableSource(
                create_snapshot_table(spark, {1: None}, [], ("a", 1, None))
            ).batches({})
        )
        == []
    )
