"""Tests for applying merge rules and ``MERGE INTO`` statements to DataFrames."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from lakeweir.errors import MergeError
from lakeweir.operators.merge import Merge, insert_new, upsert
from lakeweir.operators.merge_statement import (
    parse_merge_statement,
    build_merge_statement,
)
from lakeweir.operators.outcomes import BoundMerge, merge_rows
from lakeweir.workspace import staged
from tests.support import multiset, create_df, plan_of, session_settings

TARGET_ROWS = [
    (1, "old", 5),
    (1, "twin", None),
    (2, "stays", 5),
    (3, "three", 5),
    (None, "no key", 5),
]
SOURCE_ROWS = [
    (1, "early", 1),
    (1, None, 4),
    (3, "gone", 9),
    (4, "new", None),
    (None, "keyless", 6),
]
SCHEMA = "id int, name string, at int"


@pytest.fixture
def merged(spark):
    def run_merge(rule, source_rows=SOURCE_ROWS, source_schema=SCHEMA):
        if isinstance(rule, str):
            rule = parse_merge_statement(spark, rule, "lake.shop.items")
        return multiset(
            merge_rows(
                create_df(spark, SCHEMA, *TARGET_ROWS),
                create_df(spark, source_schema, *source_rows),
                rule,
            )
        )

    return run_merge


def test_upsert_overwrites_duplicates_with_nulls_and_never_matches_null_keys(merged):
    assert merged(upsert(["id"], ["at"])) == multiset(
        [(1, None, 4), (1, None, 4), TARGET_ROWS[2], TARGET_ROWS[4], *SOURCE_ROWS[2:]]
    )


def test_null_safe_keys_match(merged):
    assert merged(upsert(["id"], ["at"], null_safe=True)) == multiset(
        [(1, None, 4), (1, None, 4), TARGET_ROWS[2], *SOURCE_ROWS[2:]]
    )


def test_only_newer_changes_update_or_delete(merged):
    rule = upsert(
        ["id"], ["at"], only_if_newer=["at"], delete_when="source.name = 'gone'"
    )

    assert merged(rule) == multiset(
        [TARGET_ROWS[0], (1, None, 4), TARGET_ROWS[2], TARGET_ROWS[4], *SOURCE_ROWS[3:]]
    )


def test_delete_missing_removes_rows_not_matched_by_source(merged):
    assert merged(upsert(["id"], ["at"], delete_missing=True)) == multiset(
        [(1, None, 4), *SOURCE_ROWS[1:]]
    )


def test_insert_new_leaves_existing_rows_unchanged(merged):
    assert merged(insert_new(["id"], ["at"])) == multiset(
        [*TARGET_ROWS, *SOURCE_ROWS[3:]]
    )


def test_delete_markers_and_inserts_replace_any_number_of_rows_per_key(merged):
    batch = [(1, None, None), (3, None, None), (3, "a", 1), (3, "b", 2)]
    statement = """
        MERGE INTO items t USING source_table s ON t.id = s.id AND s.at IS NULL
        WHEN MATCHED THEN DELETE WHEN NOT MATCHED AND s.at IS NOT NULL THEN INSERT *
    """

    assert merged(statement, batch) == multiset(
        [TARGET_ROWS[2], TARGET_ROWS[4], *batch[2:]]
    )


@pytest.mark.parametrize(
    ("on", "keys"),
    [
        ("target.id = source.id AND source.at IS NULL", ["id"]),
        ("`SOURCE`.`name` = string(ID)", ["id"]),
        ("target.id = source.id AND target.at < source.at", ["id", "at"]),
    ],
)
def test_merge_keys_include_only_target_columns(spark, on, keys):
    df = create_df(spark, SCHEMA)

    assert BoundMerge(Merge(on), df, df.schema).keys == keys


def test_statement_with_all_clause_types(merged):
    statement = """
        merge into shop.items t using (select * from source_table where at is distinct from 1) s
        on t.id = s.id -- a comment with WHEN MATCHED in it
        when matched and s.name = 'gone' then delete
        when matched and t.at is not null then update set t.name = 'ON; ' || t.name
        when not matched and s.id is not null then insert (id, at) values (s.id, 7.0)
        when not matched by source and t.id is null then update set at = -1;
    """

    assert merged(statement) == multiset(
        [
            (1, "ON; old", 5),
            TARGET_ROWS[1],
            TARGET_ROWS[2],
            (4, None, 7),
            (None, "no key", -1),
        ]
    )


def test_rule_round_trips_through_merge_statement(merged):
    delete_condition = "source.name = 'gone'"
    rule = upsert(
        ["id"], only_if_newer=["at"], delete_when=delete_condition, delete_missing=True
    )
    statement = build_merge_statement(rule, "items", "source_table")

    assert merged(statement, SOURCE_ROWS[1:]) == merged(rule, SOURCE_ROWS[1:])


@pytest.mark.parametrize(
    ("on", "changes", "layout"),
    [
        ("t.id = s.id", SOURCE_ROWS, SCHEMA),
        ("t.id = abs(s.id)", [(1, "a", 1), (-1, "b", 1)], SCHEMA),
        (
            "t.id = s.id",
            [("1", "a", 1), ("01", "b", 1)],
            "id string, name string, at int",
        ),
        ("t.id = s.id OR t.id = s.at", [(1, "a", 0), (9, "b", 1)], SCHEMA),
    ],
)
def test_rejects_multiple_source_rows_matching_one_target_row(
    merged, on, changes, layout
):
    statement = f"MERGE INTO items t USING source_table s ON {on} WHEN MATCHED THEN UPDATE SET *"

    with pytest.raises(MergeError, match="several source rows"):
        merged(statement, changes, layout)


def test_unmatched_source_rows_with_duplicate_keys_are_all_inserted(merged):
    duplicate_key_rows = [(8, "a", 1), (8, "b", 2), (None, "c", 3), (None, "d", 4)]

    assert merged(upsert(["id"]), duplicate_key_rows) == multiset(
        [*TARGET_ROWS, *duplicate_key_rows]
    )


@pytest.mark.parametrize(
    ("statement", "complaint"),
    [
        (
            "MERGE INTO other USING source_table s ON true WHEN MATCHED THEN DELETE",
            "not into",
        ),
        (
            "MERGE INTO x.items USING source_table s ON true WHEN MATCHED THEN DELETE",
            "not into",
        ),
        ("MERGE INTO items USING", "not valid SQL"),
        ("DELETE FROM items", "not a MERGE"),
        (
            "MERGE INTO items USING source_table s ON false WHEN MATCHED THEN UPDATE SET x = 1",
            "lacks",
        ),
        (
            "MERGE INTO items t USING source_table ON false WHEN MATCHED THEN UPDATE SET x.at = 1",
            "not a whole column",
        ),
    ],
)
def test_rejects_invalid_statements(merged, statement, complaint):
    with pytest.raises(MergeError, match=complaint):
        merged(statement)


def test_integer_overflow_fails_even_without_ansi_mode(spark, merged):
    bigint_schema = "id int, name string, at bigint"
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(PySparkException, match="cannot hold 5000000000"):
            merged(upsert(["id"], ["at"]), [(9, "a", 5_000_000_000)], bigint_schema)


def test_skewed_target_key_is_split_across_tasks(spark):
    ids_df = spark.range(0, 60_000, 1, 6)
    target_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS id", "md5(string(id)) AS v")
    batch_df = spark.range(0, 60_000, 2).selectExpr("id", "'new' AS v")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    rule = upsert(["id"], ["v"])
    with session_settings(spark, skew_join_conf), staged(
        rule.source_rows(batch_df)
    ) as source_df:
        count_df = merge_rows(target_df, source_df, upsert(["id"])).selectExpr(
            "count(v) AS count"
        )
        assert count_df.collect()[0]["count"] == 60_000 + 9_999
        assert "SortMergeJoin(skew=true)" in plan_of(count_df)
