"""Tests for reads, writes and file rewrites on directory-backed tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from lakeweir.errors import CommitConflict, SchemaError, TableError
from lakeweir.operators.merge import insert_new, upsert
from lakeweir.sinks.commits import WriterProgress
from lakeweir.sinks.definition import TableDefinition
from lakeweir.sinks.table import Table
from tests.support import (
    multiset,
    input_file_names,
    create_df,
    plan_of,
    collect_stage_metrics,
)

SCHEMA = "id int, state string, units int"
INITIAL_ROWS = [
    (1, "A", 1),
    (1, "B", 2),
    (2, "B", 3),
    (3, "C", 4),
    (4, "D", 5),
    (None, "D", 6),
]
UPSERT = upsert(["id"], ["units"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, *values)


@pytest.fixture
def create(spark, tmp_path, rows):
    def create_table(values=INITIAL_ROWS, partition_by=("state",), **settings) -> Table:
        definition = TableDefinition(
            StructType.fromDDL(SCHEMA), partition_by, **settings
        )
        return Table(spark, str(tmp_path / "odd [name] {1}*")).create(
            definition, rows(*values)
        )

    return create_table


def get_partition_files(table: Table, state: str) -> set[str]:
    return input_file_names(table.read().where(f"state = '{state}'"))


def test_partition_values_round_trip(create):
    states = [
        None,
        "",
        " ",
        "null",
        "07",
        "bx",
        "BX",
        "a/b=c%20",
        "\u00e9",
        "e\u0301",
        "x" * 400,
    ]
    values = [(n, state, n) for n, state in enumerate(states)]

    assert multiset(create(values).read()) == multiset(values)


def test_partition_filter_prunes_other_partitions(create):
    filtered_df = create().read().where("state = 'B'")

    assert multiset(filtered_df) == multiset(INITIAL_ROWS[1:3])
    assert "PartitionFilters: []" not in plan_of(filtered_df)
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.selectedPartitions().partitionCount() == 1


def test_long_partition_values_do_not_disable_pruning(create):
    long_rows = [(7, "x" * 65, 7), (8, "y" * 65, 8)]
    table = create([*INITIAL_ROWS, *long_rows])
    scans = (
        table.read()
        .where("state = 'B'")
        ._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
    )
    partition_counts = [
        scans.apply(n).selectedPartitions().partitionCount()
        for n in range(scans.size())
    ]

    assert sorted(partition_counts) == [1, len(long_rows)]
    for state, expected in [("B", INITIAL_ROWS[1:3]), ("x" * 65, long_rows[:1])]:
        partition_df = table.read_partition(state)
        assert (
            multiset(partition_df) == multiset(expected)
            and len(partition_df.inputFiles()) == 1
        )


def test_snapshot_folder_count_stays_bounded_across_appends(spark, create, monkeypatch):
    monkeypatch.setattr("lakeweir.sinks.table.MAX_FOLDERS", 4)
    table = create([(n, "large", n) for n in range(5_000)], partition_by=())
    for n in range(25):
        table.append(spark.sql(f"SELECT {n} AS id, 'A' AS state, 1 AS units"))
        assert len(table.log.read().data) <= 4

    assert (
        table.read().count() == 5_025
        and table.log.read(0).pieces < table.log.read().pieces
    )
    assert table.read_appended(0, table.current_snapshot()).count() == 25


@pytest.mark.parametrize(
    ("settings", "codec"), [({}, "ZSTD"), ({"compression": "gzip"}, "GZIP")]
)
def test_files_use_configured_compression_codec(create, settings, codec):
    files = Path(create(**settings).path).rglob("*.parquet")

    assert {pq.read_metadata(f).row_group(0).column(0).compression for f in files} == {
        codec
    }


def test_append_resolves_columns_by_name_and_rejects_missing_or_extra_columns(
    spark, create
):
    table = create([])
    table.append(
        create_df(spark, "UNITS bigint, state string, id string", (2, "A", "1"))
    )
    for invalid_schema in ("id int, state string", f"{SCHEMA}, surplus int"):
        with pytest.raises(SchemaError):
            table.append(create_df(spark, invalid_schema))

    assert multiset(table.read()) == multiset([(1, "A", 2)])
    assert table.current_snapshot() == 1


def test_failed_overwrite_preserves_existing_rows(spark, create, rows):
    table = create(partition_by=())
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "int(id) AS id",
        "'Z' AS state",
        "int(if(id = 7, raise_error('lost'), 1)) AS units",
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert multiset(table.read()) == multiset(INITIAL_ROWS)

    table.overwrite(rows((9, "Z", 9)))
    assert multiset(table.read()) == multiset([(9, "Z", 9)])
    assert multiset(table.read(0)) == multiset(INITIAL_ROWS)


def test_overwrite_partitions_preserves_other_partitions(create, rows):
    table = create()
    files_before = get_partition_files(table, "C")
    table.overwrite_partitions(rows((9, "B", 9), (9, None, 9)))

    assert multiset(table.read()) == multiset(
        [INITIAL_ROWS[0], *INITIAL_ROWS[3:], (9, "B", 9), (9, None, 9)]
    )
    assert get_partition_files(table, "C") == files_before


def test_overwrite_keys_replaces_all_matching_rows(spark, create, rows):
    table = create()
    new_rows = [(3, "A", 7), (3, "B", 8)]
    table.overwrite_keys(create_df(spark, "id bigint", (1,), (3,)), rows(*new_rows))
    assert multiset(table.read()) == multiset(
        [INITIAL_ROWS[2], *INITIAL_ROWS[4:], *new_rows]
    )

    table.merge(rows((2, "B", 9)), UPSERT)
    assert multiset(table.read()) == multiset(
        [(2, "B", 9), *INITIAL_ROWS[4:], *new_rows]
    ), "old rows stay hidden"


@pytest.mark.usefixtures("either_plan")
def test_copy_on_write_rewrites_only_affected_partitions(create, rows):
    table = create()
    files_before = {state: get_partition_files(table, state) for state in "BD"}
    table.merge(rows((3, "B", 7)), UPSERT)

    assert multiset(table.read()) == multiset(
        [*INITIAL_ROWS[:3], (3, "B", 7), *INITIAL_ROWS[4:]]
    )
    assert get_partition_files(table, "D") == files_before["D"]
    assert not get_partition_files(table, "B") & files_before["B"]
    assert len(table.log.read().partitions) == 3, "the emptied partition is gone"


@pytest.mark.usefixtures("either_plan")
def test_insert_only_merge_does_not_rewrite_files(create, rows):
    table = create()
    files_before = input_file_names(table.read())
    table.merge(rows((1, "A", 9), (8, "A", 8)), insert_new(["id"], ["units"]))

    assert multiset(table.read()) == multiset([*INITIAL_ROWS, (8, "A", 8)])
    assert files_before < input_file_names(table.read())


@pytest.mark.usefixtures("either_plan")
def test_merge_on_read_writes_only_deltas_and_compaction_preserves_rows(create, rows):
    table = create(table_type="mor")
    base = table.log.read().pieces
    table.merge(rows((1, "C", 7), (None, "C", 8)), UPSERT)
    conditional_upsert = upsert(
        ["id"], ["units"], only_if_newer=["units"], delete_when="source.state IS NULL"
    )
    table.merge(rows((1, "A", 0), (2, "A", 9), (3, None, 9)), conditional_upsert)
    expected = multiset(
        [(1, "C", 7), (1, "C", 7), (None, "C", 8), (2, "A", 9), *INITIAL_ROWS[4:]]
    )

    assert base < table.log.read().pieces
    assert (multiset(table.read()), table.pending_deltas()) == (expected, 2)

    table.compact()
    assert (multiset(table.read()), table.pending_deltas()) == (expected, 0)
    assert len(table.log.read().data) == 1


def test_failed_compaction_leaves_table_unchanged(create, rows, monkeypatch):
    table = create(table_type="MOR", partition_by=())
    table.merge(rows((2, "Z", 9)), UPSERT, WriterProgress("job", 1))
    commit_before = table.log.read()

    def fail_publish(commit):
        raise OSError("the process died")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table.log, "publish", fail_publish)
        table.compact()
    assert table.log.read() == commit_before
    assert table.obsolete_files().count() == 1

    table.compact()
    assert table.receipt("job") == 1


def test_update_and_delete_rewrite_only_affected_partitions(create):
    table = create()
    files_before = get_partition_files(table, "D")
    table.update({"state": "'B'", "units": "units * 10"}, where="state = 'A'")
    table.delete("id = 3")

    assert multiset(table.read()) == multiset(
        [(1, "B", 10), *INITIAL_ROWS[1:3], *INITIAL_ROWS[4:]]
    )
    assert get_partition_files(table, "D") == files_before


@pytest.mark.parametrize(
    ("change_feed", "left", "entered"),
    [(True, "before", "after"), (False, "delete", "insert")],
)
def test_read_changes_with_and_without_change_feed(
    create, rows, change_feed, left, entered
):
    table = create(change_feed=change_feed)
    table.merge(rows((2, "C", 9), (3, "C", 4)), UPSERT)
    table.append(rows((7, "E", 7)))

    assert multiset(table.read_changes(0, 2)) == multiset(
        [(1, left, 2, "B", 3), (1, entered, 2, "C", 9), (2, "insert", 7, "E", 7)]
    )
    assert multiset(table.read_appended(0, 2)) == multiset([(7, "E", 7)])
    assert [row.commit_kind for row in table.history().collect()] == [
        "create",
        "merge",
        "append",
    ]


@pytest.mark.usefixtures("either_plan")
def test_merge_retries_after_commit_conflict(spark, create, rows, monkeypatch):
    table = create(partition_by=())
    original_publish = table.log.publish

    def publish_with_conflict(commit):
        if commit.version == 1:
            Table(spark, table.path).merge(
                rows((9, "first", 1), (2, "first", 1)), UPSERT
            )
        return original_publish(commit)

    monkeypatch.setattr(table.log, "publish", publish_with_conflict)

    assert table.merge(rows((9, "second", 2)), UPSERT) == 2
    assert multiset(table.read().where("id IN (2, 9)")) == multiset(
        [(9, "second", 2), (2, "first", 1)]
    )


def test_concurrent_appends_all_commit(spark, create, rows):
    path = create([], partition_by=()).path
    with ThreadPoolExecutor(4) as pool:
        versions = pool.map(
            lambda n: Table(spark, path).append(rows((n, "A", n))), range(4)
        )

    assert sorted(versions) == [1, 2, 3, 4]
    assert Table(spark, path).read().count() == 4


def test_duplicate_writer_progress_raises_commit_conflict(create, rows):
    table = create([], partition_by=())
    table.append(rows((1, "A", 1)), WriterProgress("job", "batch 1"))

    with pytest.raises(CommitConflict):
        table.append(rows((1, "A", 1)), WriterProgress("job", "batch 1"))


def test_added_columns_are_null_in_existing_rows(spark, create):
    table = create(INITIAL_ROWS[:1])
    evolved_schema = f"{SCHEMA}, coupon string"
    for _ in ("adds", "finds nothing to add"):
        table.add_missing_columns(StructType.fromDDL(evolved_schema))
    table.append(create_df(spark, evolved_schema, (5, "A", 5, "SAVE")))

    assert multiset(table.read()) == multiset([(1, "A", 1, None), (5, "A", 5, "SAVE")])
    assert table.current_snapshot() == 2


def test_restore_rejects_rollback_of_writer_progress(create, rows):
    table = create(partition_by=())
    table.overwrite(rows())
    table.restore(0)
    assert multiset(table.read()) == multiset(INITIAL_ROWS)

    table.append(rows((9, "Z", 9)), WriterProgress("job", 1))
    with pytest.raises(TableError, match="job"):
        table.restore(0)


def test_compacts_only_partitions_with_multiple_small_files(create, rows):
    table = create()
    table.append(rows((8, "A", 8)))
    files_before = {state: get_partition_files(table, state) for state in "AB"}

    table.compact_small_files(small_bytes=1)
    assert (
        get_partition_files(table, "A") == files_before["A"]
    ), "files that are large enough stay"

    table.compact_small_files()
    assert multiset(table.read()) == multiset([*INITIAL_ROWS, (8, "A", 8)])
    assert (len(get_partition_files(table, "A")), get_partition_files(table, "B")) == (
        1,
        files_before["B"],
    )
    obsolete_paths = [row.file_path for row in table.obsolete_files().collect()]
    assert {Path(path).name for path in obsolete_paths} == {
        Path(path).name for path in files_before["A"]
    }
    assert table.obsolete_files(keep_from=1).isEmpty()


def test_invalid_table_operations_raise_errors(spark, create, tmp_path):
    table = create([], partition_by=())
    for operation in (
        Table(spark, str(tmp_path / "nothing")).read,
        lambda: table.read(5),
        lambda: table.create(table.definition),
    ):
        with pytest.raises(TableError):
            operation()
    with pytest.raises(SchemaError):
        replace(table.definition, partition_by=["nowhere"])


def test_partitioned_overwrite_avoids_sort(spark, create):
    table = create()
    batch_df = spark.range(200_000).selectExpr(
        "int(id) AS id", "string(id % 5) AS state", "int(id % 7) AS units"
    )
    stages = collect_stage_metrics(spark, lambda: table.overwrite(batch_df))

    assert max(stage.peakExecutionMemory() for stage in stages) == 0
    assert multiset(table.read().groupBy("state").count()) == multiset(
        (str(n), 40_000) for n in range(5)
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_writes_one_file_per_partition_beyond_concurrent_writer_limit(create):
    values = [(n, f"S{n % 80}", n) for n in range(400)]
    table = create(values)

    assert multiset(table.read()) == multiset(values)
    assert len(input_file_names(table.read())) == 80
