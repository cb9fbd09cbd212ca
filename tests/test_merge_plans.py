"""Tests that table merges match a reference implementation and shuffle only the data they need."""

from __future__ import annotations

import math
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from lakeweir.errors import MergeError
from lakeweir.operators.key_filter import KeyFilter
from lakeweir.operators.merge import DELETE, UPDATE, Clause, Merge, upsert
from lakeweir.operators.merge_statement import parse_merge_statement
from lakeweir.operators.outcomes import BoundMerge, merge_rows
from lakeweir.sinks.definition import TableDefinition
from lakeweir.sinks.table import Table
from tests.support import (
    NO_BROADCAST_CONF,
    multiset,
    create_df,
    count_shuffled_rows,
    session_settings,
    collect_stage_metrics,
)

SCHEMA = "id int, state string, units int"
MERGE_SQL = """
MERGE INTO items t USING source_table s ON t.id = s.id
WHEN MATCHED AND s.units < 0 THEN DELETE
WHEN MATCHED AND s.units > t.units THEN UPDATE SET state = s.state, units = t.units + s.units
WHEN NOT MATCHED AND units IS NOT NULL THEN INSERT (id, state, units) VALUES (id, state, units)
"""


def reference_merge(target_rows: list[tuple], source_rows: list[tuple]) -> list[tuple]:
    """Compute the expected result of ``MERGE_SQL`` row by row in plain Python."""
    source_by_key = {row[0]: row for row in source_rows if row[0] is not None}
    result = []
    for key, state, units in target_rows:
        _, new_state, new_units = source_by_key.get(key, (None, None, None))
        if new_units is not None and new_units < 0:
            continue
        is_updated = None not in (units, new_units) and new_units > units
        result.append(
            (key, new_state, units + new_units) if is_updated else (key, state, units)
        )
    target_keys = {row[0] for row in target_rows} - {None}
    return result + [
        row for row in source_rows if row[0] not in target_keys and row[2] is not None
    ]


def random_rows(rng: random.Random, keys: list[int | None]) -> list[tuple]:
    states = [None, "", "A", "a"]
    units = [None, -1, 0, 1, 2, 5, 9]
    return [(key, rng.choice(states), rng.choice(units)) for key in keys]


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"partition_by": ["state"], "change_feed": True},
        {"table_type": "MOR", "change_feed": True},
        {"table_type": "MOR", "partition_by": ["state"]},
    ],
    ids=[
        "plain",
        "partitioned with feed",
        "merge-on-read with feed",
        "partitioned merge-on-read",
    ],
)
def test_merges_match_reference_implementation(spark, tmp_path, settings):
    rng = random.Random(7)
    initial_rows = expected = random_rows(
        rng, [0] * 15 + [None] * 3 + [*range(1, 20), *range(8)]
    )
    definition = TableDefinition(StructType.fromDDL(SCHEMA), **settings)
    table = Table(spark, str(tmp_path / "items")).create(
        definition, create_df(spark, SCHEMA, *initial_rows)
    )
    rule = parse_merge_statement(spark, MERGE_SQL, "items")

    for _ in range(2):
        batch = [
            (0, "B", 3),
            *random_rows(rng, [None, None, *rng.sample(range(1, 30), 20)]),
        ]
        table.merge(create_df(spark, SCHEMA, *batch), rule)
        expected = reference_merge(expected, batch)
    assert multiset(table.read()) == multiset(expected)

    if definition.change_feed:
        replayed = Counter(initial_rows)
        for _, change_type, *row in table.read_changes(0, 2).collect():
            replayed[tuple(row)] += 1 if change_type in ("insert", "after") else -1
        assert replayed == multiset(expected)


@pytest.mark.usefixtures("either_plan")
def test_multiple_source_matches_fail_before_writing_table_files(spark, tmp_path):
    target_df = create_df(spark, SCHEMA, (1, "A", 1), (2, "A", 1))
    table = Table(spark, str(tmp_path / "items")).create(
        TableDefinition(target_df.schema), target_df
    )
    rule = parse_merge_statement(spark, MERGE_SQL, "items")

    with pytest.raises(
        MergeError, match="several source rows match one target row: {'id': 2"
    ):
        table.merge(create_df(spark, SCHEMA, (2, "B", 5), (2, "C", 6)), rule)
    assert table.current_snapshot() == 0 and table.obsolete_files().isEmpty()


@pytest.mark.usefixtures("either_plan")
def test_merge_supports_partition_column_as_key_and_arbitrary_column_names(
    spark, tmp_path
):
    schema = "action string, before int, `after all` int"
    target_df = create_df(spark, schema, ("a", 1, 1), ("b", 1, 1))
    definition = TableDefinition(target_df.schema, partition_by=["action"])
    table = Table(spark, str(tmp_path / "items")).create(definition, target_df)
    statement = """MERGE INTO items USING source_table s ON items.action = s.action
        WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"""

    batch_df = create_df(spark, schema, ("a", 2, 2), ("c", 3, 3))
    table.merge(batch_df, parse_merge_statement(spark, statement, "items"))
    assert multiset(table.read()) == multiset([("a", 2, 2), ("b", 1, 1), ("c", 3, 3)])


@pytest.mark.parametrize("table_type", ["COW", "MOR"])
def test_shuffled_rows_scale_with_batch_size_not_table_size(
    spark, tmp_path, table_type
):
    columns = ["int(id) AS id", "string(id % 3) AS state"]
    target_df = spark.range(100_000).selectExpr(*columns, "1 AS units")
    definition = TableDefinition(target_df.schema, ["state"], table_type)
    table = Table(spark, str(tmp_path / "items")).create(definition, target_df)
    rule = parse_merge_statement(spark, MERGE_SQL, "items")
    table.merge(spark.range(50_000).selectExpr(*columns, "2 AS units"), rule)
    batch_df = spark.range(0, 125_000, 1_250).selectExpr(*columns, "10 AS units")

    with session_settings(spark, NO_BROADCAST_CONF):
        assert (
            0
            < count_shuffled_rows(spark, lambda: table.merge(batch_df, rule))
            < 20 * 100
        )
        assert (
            count_shuffled_rows(spark, table.read_keys(batch_df.select("id")).collect)
            < 10 * 100
        )
    assert tuple(table.read().selectExpr("count(*)", "sum(units)").first()) == (
        100_020,
        201_000,
    )


def test_update_shuffles_only_rows_that_change_partition(spark, tmp_path):
    target_df = create_df(
        spark, SCHEMA, *[(n, [None, "A", "B"][n % 3], 1) for n in range(300)]
    )
    table = Table(spark, str(tmp_path / "items"))
    table.create(TableDefinition(target_df.schema, ["state"]), target_df)

    assert (
        count_shuffled_rows(spark, lambda: table.update({"state": "'B'"}, "id < 6"))
        < 20
    )
    assert table.read().where("state = 'B'").count() == 104


@pytest.mark.parametrize(
    ("on", "columns"),
    [
        (
            "target.id = source.id AND (SOURCE.`state` <=> target.state)",
            ["id", "state"],
        ),
        ("target.id = source.id AND target.units > source.units", ["id"]),
        (
            "target.id = source.id AND target.state = source.state OR target.units = 1",
            [],
        ),
        ("NOT target.id = source.id", []),
        ("target.id = source.state AND target.id = target.units", []),
    ],
)
def test_key_filter_uses_only_equi_join_columns(spark, on, columns):
    df = create_df(spark, SCHEMA)
    merge = BoundMerge(Merge(on, matched=[Clause(DELETE)]), df, df.schema)

    assert merge.key_filter().columns == columns


def test_key_filter_matches_nulls_signed_zeros_and_mixed_integer_widths(spark):
    keys = create_df(
        spark, "id int, price double", (1, -0.0), (None, None), (2, math.nan)
    )
    df = create_df(
        spark, "id bigint, price double", (1, 0.0), (None, None), (2, math.nan), (3, 0)
    )
    key_filter = KeyFilter(keys)

    assert (key_filter.passing(df).count(), multiset(key_filter.failing(df))) == (
        3,
        multiset([(3, 0)]),
    )


def test_merge_prunes_unused_source_columns(spark, tmp_path):
    target_df = create_df(spark, SCHEMA, (1, "A", 1))
    table = Table(spark, str(tmp_path / "items")).create(
        TableDefinition(target_df.schema), target_df
    )
    batch_df = spark.range(1, 3).selectExpr("id", "'B' AS STATE", "2 AS units")

    table.merge(
        batch_df.selectExpr("*", "string(raise_error('read')) AS unused"),
        upsert(["id"]),
    )
    assert multiset(table.read()) == multiset([(1, "B", 2), (2, "B", 2)])

    wildcard_update = Clause(UPDATE, {"state": "string(struct(source.*))"})
    table.merge(batch_df, Merge("target.id = source.id", [wildcard_update]))
    assert multiset(table.read()) == multiset(
        [(1, "{1, B, 2}", 2), (2, "{2, B, 2}", 2)]
    )


def create_notes_df(spark, note_bytes: int, version: int):
    """Create a DataFrame of 1,000 rows, each with a note of random, incompressible bytes."""
    rng = random.Random(version)
    rows = [(n, version, rng.randbytes(note_bytes)) for n in range(1_000)]
    return create_df(spark, "id int, version int, note binary", *rows)


def create_merge_on_read_table(base_dir, df) -> Table:
    definition = TableDefinition(df.schema, table_type="MOR")
    return Table(df.sparkSession, str(base_dir / "notes")).create(definition, df)


def count_shuffled_bytes(spark, action) -> int:
    with session_settings(spark, NO_BROADCAST_CONF):
        return sum(
            stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
        )


def test_merge_on_read_does_not_shuffle_overwritten_values(spark, tmp_path):
    table = create_merge_on_read_table(tmp_path, create_notes_df(spark, 2_000, 1))
    batch_df = create_notes_df(spark, 1, 2)

    assert (
        count_shuffled_bytes(spark, lambda: table.merge(batch_df, upsert(["id"])))
        < 500_000
    )
    assert table.read().exceptAll(batch_df).isEmpty() and table.read().count() == 1_000


def test_conditionally_updated_rows_are_not_joined_with_delete_keys(spark, tmp_path):
    table = create_merge_on_read_table(tmp_path, create_notes_df(spark, 1, 1))
    batch_df = create_notes_df(spark, 2_000, 2)
    update_if_newer = Clause(UPDATE, condition="source.version > target.version")
    rule = Merge("target.id = source.id", [update_if_newer])

    assert count_shuffled_bytes(spark, lambda: table.merge(batch_df, rule)) < 3_000_000
    assert table.read().exceptAll(batch_df).isEmpty() and table.read().count() == 1_000


def test_read_does_not_shuffle_rows_from_latest_merge(spark, tmp_path):
    table = create_merge_on_read_table(tmp_path, create_notes_df(spark, 1, 1))
    batch_df = create_notes_df(spark, 2_000, 2)
    table.merge(batch_df, upsert(["id"]))

    assert count_shuffled_bytes(spark, lambda: table.read().collect()) < 500_000
    assert table.read().exceptAll(batch_df).isEmpty() and table.read().count() == 1_000


def test_key_filter_is_compact_with_low_false_positive_rate(spark):
    keys = spark.range(500_000)
    key_filter = KeyFilter(keys)

    assert (
        sum(
            s.resultSize()
            for s in collect_stage_metrics(spark, key_filter.passing(keys).count)
        )
        < 2_000_000
    )
    assert key_filter.failing(keys).isEmpty()
    assert key_filter.passing(spark.range(500_000, 1_000_000)).count() < 10_000


def test_large_key_filter_sends_under_two_bytes_per_key_to_driver(spark):
    keys = spark.range(2_000_000)
    key_filter = KeyFilter(keys)

    assert (
        sum(
            s.resultSize()
            for s in collect_stage_metrics(spark, key_filter.passing(keys).count)
        )
        < 4_000_000
    )
    assert key_filter.failing(keys).isEmpty()
    assert key_filter.passing(spark.range(2_000_000, 3_000_000)).count() < 15_000


@pytest.mark.parametrize("table_type", ["COW", "MOR"])
def test_large_batch_shuffles_only_matched_rows_once(
    spark, tmp_path, monkeypatch, table_type
):
    monkeypatch.setattr("lakeweir.sinks.strategies.FEW_SOURCE_ROWS", 100, raising=False)
    target_df = create_notes_df(spark, 1, 1).where("id % 4 = 0")
    batch_df = create_notes_df(spark, 2_000, 2)
    definition = TableDefinition(target_df.schema, table_type=table_type)
    table = Table(spark, str(tmp_path / "notes")).create(
        definition, target_df.union(target_df)
    )

    assert (
        count_shuffled_bytes(spark, lambda: table.merge(batch_df, upsert(["id"])))
        < 750_000
    )
    assert multiset(table.read()) == multiset(batch_df) + multiset(
        batch_df.where("id % 4 = 0")
    )


def test_read_does_not_shuffle_older_rows_unmatched_by_delete_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lakeweir.sinks.folders.FEW_KEY_BYTES", 0, raising=False)
    table = create_merge_on_read_table(tmp_path, create_notes_df(spark, 1, 1))
    v2_df = create_notes_df(spark, 2_000, 2)
    v3_df = create_notes_df(spark, 1, 3).where("id < 50")
    table.merge(v2_df, upsert(["id"]))
    table.merge(v3_df, upsert(["id"]))

    assert count_shuffled_bytes(spark, lambda: table.read().collect()) < 500_000
    assert multiset(table.read()) == multiset(v2_df.where("id >= 50")) + multiset(v3_df)


def test_read_shuffles_only_keys_of_superseded_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lakeweir.sinks.folders.FEW_KEY_BYTES", 0)
    v1_df = create_notes_df(spark, 2_000, 1)
    v2_df = create_notes_df(spark, 1, 2).where("id >= 50")
    table = create_merge_on_read_table(tmp_path, v1_df)
    table.merge(v2_df, upsert(["id"]))
    expected = multiset(v1_df.where("id < 50")) + multiset(v2_df)

    assert count_shuffled_bytes(spark, lambda: table.read().collect()) < 500_000
    assert multiset(table.read()) == expected

    # A single-block filter is saturated, so live rows also pass as false positives.
    monkeypatch.setattr("lakeweir.operators.key_filter._MAX_BLOCKS", 1)
    assert multiset(table.read()) == expected


def test_large_table_filters_preserve_null_and_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lakeweir.sinks.folders.FEW_KEY_BYTES", 0)
    monkeypatch.setattr("lakeweir.sinks.strategies.FEW_SOURCE_ROWS", 0)
    target_df = create_df(
        spark, SCHEMA, (None, "A", 1), (1, "A", 1), (1, None, 9), (2, "", 1)
    )
    definition = TableDefinition(target_df.schema, ["state"], "MOR")
    table = Table(spark, str(tmp_path / "items")).create(definition, target_df)
    changes = [(None, "B", 2), (1, "B", 2), (3, "C", 2)]
    rule = upsert(["id"], null_safe=True, only_if_newer=["units"])

    table.merge(create_df(spark, "id bigint, state string, units int", *changes), rule)
    table.overwrite_keys(
        create_df(spark, "state string", ("",)), create_df(spark, SCHEMA, (4, "", 4))
    )
    assert multiset(table.read()) == multiset([*changes, (1, None, 9), (4, "", 4)])


def test_merge_retry_after_commit_conflict_does_not_reread_source(
    spark, tmp_path, monkeypatch
):
    table = create_merge_on_read_table(tmp_path, create_df(spark, SCHEMA, (1, "A", 1)))
    batch_path = tmp_path / "batch.csv"
    original_publish = table.log.publish
    batch_path.write_text("1,B,2\n2,B,2\n")

    def publish_with_conflict(commit):
        if commit.version == 1:
            Table(spark, table.path).append(
                create_df(spark, SCHEMA, (2, "A", 1), (3, "A", 1))
            )
            batch_path.write_text("1,C,3\n2,C,3\n")
        return original_publish(commit)

    monkeypatch.setattr(table.log, "publish", publish_with_conflict)
    assert table.merge(spark.read.csv(str(batch_path), SCHEMA), upsert(["id"])) == 2
    assert multiset(table.read()) == multiset([(1, "B", 2), (2, "B", 2), (3, "A", 1)])


def test_concurrent_merges_each_write_once(spark, tmp_path):
    table = create_merge_on_read_table(tmp_path, create_df(spark, SCHEMA, (0, "A", 0)))
    rule = upsert(["id"], only_if_newer=["units"])

    def run_merge(n: int) -> int:
        return Table(spark, table.path).merge(
            create_df(spark, SCHEMA, (0, "B", n), (n, "B", n)), rule
        )

    with ThreadPoolExecutor(2) as pool:
        assert sorted(pool.map(run_merge, [1, 2])) == [1, 2]
    assert multiset(table.read()) == multiset([(0, "B", 2), (1, "B", 1), (2, "B", 2)])
    assert table.obsolete_files(keep_from=0).isEmpty()


def test_few_unchanged_rows_are_not_joined_with_all_delete_keys(spark, tmp_path):
    target_df = spark.range(50_000).selectExpr("id", "1 AS version")
    unchanged_df = create_df(
        spark, "id bigint, version int", (7, 3), (7, 3), (None, 3), (-1, 3)
    )
    null_key_df = create_df(spark, "id bigint, version int", (None, 1))
    table = create_merge_on_read_table(
        tmp_path, target_df.union(unchanged_df).union(null_key_df)
    )
    batch_df = spark.range(-2, 50_000).selectExpr(
        "nullif(id, -2) AS id", "2 AS version"
    )
    rule = replace(
        upsert(["id"], null_safe=True, only_if_newer=["version"]), unique_source=True
    )

    # Both sides of the join and the delete keys are shuffled once each.
    with session_settings(spark, NO_BROADCAST_CONF):
        stages = collect_stage_metrics(spark, lambda: table.merge(batch_df, rule))
    assert sum(stage.shuffleWriteRecords() >= 50_000 for stage in stages) == 3
    assert multiset(table.read()) == multiset(
        batch_df.where("id IS DISTINCT FROM -1")
    ) + multiset(unchanged_df)


@pytest.mark.parametrize("version", [[], ["version"]])
def test_large_upsert_does_not_shuffle_payload_columns(
    spark, tmp_path, monkeypatch, version
):
    monkeypatch.setattr("lakeweir.sinks.strategies.FEW_SOURCE_ROWS", 100)
    table = create_merge_on_read_table(tmp_path, create_notes_df(spark, 2_000, 1))
    batch_df = create_notes_df(spark, 2_000, 2)
    rule = upsert(["id"], only_if_newer=version)

    assert count_shuffled_bytes(spark, lambda: table.merge(batch_df, rule)) < 500_000
    assert multiset(table.read()) == multiset(batch_df)


@pytest.mark.parametrize(("version", "null_safe"), [([], False), (["units"], True)])
def test_large_upsert_preserves_duplicate_unchanged_and_null_key_rows(
    spark, tmp_path, monkeypatch, version, null_safe
):
    monkeypatch.setattr("lakeweir.sinks.strategies.FEW_SOURCE_ROWS", 0)
    rng = random.Random(3)
    rule = upsert(["id"], null_safe=null_safe, only_if_newer=version)
    expected = random_rows(rng, [0] * 15 + [None] * 3 + [*range(1, 30), *range(10)])
    table = create_merge_on_read_table(tmp_path, create_df(spark, SCHEMA, *expected))

    for _ in range(2):
        keys = [None, 0, *rng.sample(range(1, 40), 30)]
        batch_df = create_df(spark, SCHEMA, *random_rows(rng, keys))
        table.merge(batch_df, rule)
        expected = merge_rows(
            create_df(spark, SCHEMA, *expected), batch_df, rule
        ).collect()
    assert multiset(table.read()) == multiset(expected)
