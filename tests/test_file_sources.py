"""Tests for landing folder listing, line reading and the processed-file ledger."""

from __future__ import annotations

import gzip
import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lakeweir import storage
from lakeweir.errors import SpecError
from lakeweir.functions.text import parse_strictly
from lakeweir.operators.bounded import is_in_ids, inline_or_materialize
from lakeweir.sources import delimited, ledger
from lakeweir.sources.archive import ArchiveStore, filter_files_by_prefix
from lakeweir.sources.files import FileSource
from lakeweir.sources.folder import FileSelection, FolderStore
from lakeweir.sources.formats import SparkFormat
from lakeweir.sources.lines import read_lines
from lakeweir.workspace import SHARED_FOLDER_SETTING
from tests.support import (
    multiset,
    create_df,
    plan_of,
    session_settings,
    collect_stage_metrics,
)

LINES_SCHEMA = "file_id int, line_no int, line_text string"
INVENTORY_SCHEMA = (
    "file_id bigint, file_path string, size_bytes bigint, modified_at timestamp_ntz"
)


def list_files(spark, folder):
    return FolderStore(spark, str(folder), SparkFormat("text")).listing()


def test_listing_skips_markers_and_empty_files(spark, tmp_path):
    (tmp_path / "a b" / "c+d").mkdir(parents=True)
    for name in ("a b/c+d/[1].csv", "a b/_SUCCESS", ".1.csv.crc"):
        (tmp_path / name).write_text("x")
        os.utime(tmp_path / name, (86_400, 86_400))
    (tmp_path / "empty.csv").touch()

    files_df = list_files(spark, tmp_path).drop("file_id")
    assert multiset(files_df) == multiset(
        [(f"file:{tmp_path}/a b/c+d/[1].csv", 1, datetime(1970, 1, 2))]
    )
    assert list_files(spark, tmp_path / "not yet").isEmpty()


def test_folder_listing_matches_filtered_inventory(spark, tmp_path):
    root = tmp_path / "_temporary" / "raw"
    data_files = [
        "ok/b.csv",
        "_late/a.csv",
        "_late/.x/deep/er/c.csv",
        "ok/_day=1/d.csv",
        "ok/_/e.csv",
    ]
    marker_files = ["_late/_SUCCESS", "_late/.a.crc"]
    uncommitted_files = ["ok/_temporary/0/part.csv"]
    for name in [*data_files, *marker_files, *uncommitted_files]:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(name)
    store = FolderStore(spark, str(root), SparkFormat("text"))
    inventory_df = create_df(
        spark,
        "file_path string",
        *[(f"file:{root}/{name}",) for name in data_files + marker_files],
    )

    assert multiset(store.read(store.listing()).rows) == multiset(
        (name,) for name in data_files
    )
    filtered_df = filter_files_by_prefix(inventory_df, f"file:{root}/")
    assert multiset(store.listing().select("file_path")) == multiset(
        filtered_df.select("file_path")
    )


@pytest.mark.parametrize("chosen", [1, 10_001])
def test_csv_schema_inference_ignores_unselected_files(spark, tmp_path, chosen):
    # The last two files are not selected, and one of them is intentionally corrupt.
    paths = [tmp_path / f"chosen {n}.csv" for n in range(chosen)]
    for path in paths:
        path.write_text("a,b\n1,10\n")
    (tmp_path / "a larger one.csv").write_text("b,a\n" + "ten,one\n" * 100)
    (tmp_path / "broken.csv.gz").write_bytes(b"not gzip")
    selection = FileSelection(
        create_df(spark, "file_path string", *[(str(path),) for path in paths])
    )
    df = SparkFormat("csv", {"header": True, "inferSchema": True})(selection).rows

    assert df.dtypes == [("a", "int"), ("b", "int")] and tuple(df.first()) == (1, 10)
    assert set(df.inputFiles()) == {path.as_uri() for path in paths}


def test_parquet_schema_is_inferred_from_selected_files(spark, tmp_path):
    create_df(spark, "a int", (0,)).write.parquet(str(tmp_path / "earlier"))
    create_df(spark, "a int, b int", (1, 9)).write.parquet(str(tmp_path / "pending"))
    selection = FileSelection(
        list_files(spark, tmp_path).where("file_path LIKE '%/pending/%'")
    )

    assert multiset(SparkFormat("parquet")(selection).rows) == multiset([(1, 9)])


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_lines_are_numbered_across_file_splits(spark, tmp_path, whole_file_bytes):
    lines = [["", "\r", f"line {n}\r", f"a\rb {n}"][n % 4] for n in range(3000)]
    (tmp_path / "plain").write_text("\n".join(lines), newline="")
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"one\n\nthree\n"))
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_before = set(shared_dir.glob("*"))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        selection = FileSelection(list_files(spark, tmp_path))
        lines_df = read_lines(selection, whole_file_bytes).drop("file_id")
    assert multiset(lines_df) == multiset(
        [*enumerate(lines, 1), *enumerate(["one", "", "three"], 1)]
    )
    assert set(shared_dir.glob("*")) == paths_before


@pytest.mark.parametrize(
    ("sql_type", "good", "bad"),
    [
        (
            "int",
            {"-0": 0, "007": 7},
            ["", " 1", "+1", "1.0", "1\n", "2147483648", "\u0663"],
        ),
        ("double", {"-1.50": -1.5, "3": 3.0}, ["1.", ".5", "1e3", "NaN", "12,50"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-3-1", "2025-03-01 "],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09 02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500_000)},
            [
                "2025-03-09",
                "2025-03-09T02:30:00",
                "2025-03-09 24:00:00",
                "2025-03-09 02:30:00.1234567",
            ],
        ),
    ],
)
def test_strict_parsing_requires_exact_format(spark, sql_type, good, bad):
    text_df = create_df(spark, "text string", *[(text,) for text in [*good, *bad]])

    parsed_df = text_df.select("text", parse_strictly(col("text"), sql_type))
    assert dict(parsed_df.collect()) == good | dict.fromkeys(bad)


def test_empty_folder_yields_no_lines(spark, tmp_path):
    listing_df = FolderStore(spark, str(tmp_path), SparkFormat("text")).listing()

    assert read_lines(FileSelection(listing_df)).isEmpty()


def test_lines_are_validated_against_their_file_header(spark):
    # The lines are intentionally malformed. File 2 has no header.
    lines = ["NOTE,x,Id", "a,,1\r", "", "a,,", "a,,one", "a,1"]
    lines_df = create_df(
        spark,
        LINES_SCHEMA,
        *[(1, n, line) for n, line in enumerate(lines, 1)],
        (2, 5, "a,,1"),
    )
    schema = StructType.fromDDL("id int NOT NULL, note string")

    valid_df, rejected_df = delimited.validate_lines(
        lines_df, schema, ",", by_header=True
    )
    assert multiset(valid_df) == multiset([(1, 2, 1, "a")])
    assert multiset(rejected_df.drop("line_text")) == multiset(
        [
            (1, 4, "empty", "id"),
            (1, 5, "format", "id"),
            (1, 6, "field_count", None),
            (2, 5, "field_count", None),
        ]
    )


def test_ledger_compacts_parts_and_detects_modified_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "MAX_PARTS", 2)
    content_df = create_df(spark, "file_id bigint", (1,), (2,), (3,))
    position, processed_ids = {}, []
    for file_id, day in [(1, 5), (2, 1), (3, 3), (3, 3), (1, 5), (2, 9)]:
        inventory_df = create_df(
            spark, INVENTORY_SCHEMA, (file_id, "path", 1, datetime(2025, 3, day))
        )
        source = FileSource(ArchiveStore(inventory_df, content_df), str(tmp_path))
        for batch in source.batches(position):
            position = batch.position
            processed_ids = processed_ids + [
                row.file_id for row in batch.rows.collect()
            ]

    assert processed_ids == [1, 2, 3, 2]
    assert multiset(
        source.files_read(position).select("run_no", "file_id")
    ) == multiset(enumerate(processed_ids, 1))
    assert len(position["ledger"]) == 2


def test_inventory_prefix_rejects_unsupported_uri_scheme(spark):
    with pytest.raises(SpecError):
        filter_files_by_prefix(create_df(spark, INVENTORY_SCHEMA), "ftp://store/raw/")


@pytest.mark.parametrize("limit", [2, 100])
def test_id_filter_returns_same_rows_above_and_below_inline_limit(spark, limit):
    ids_df = inline_or_materialize(spark.range(0, 10, 2), limit)

    assert multiset(
        spark.range(-3, 20).where(is_in_ids("id", ids_df, limit))
    ) == multiset(spark.range(0, 10, 2))


def test_ledger_anti_join_runs_once_per_task_after_coalesce(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "old.csv").write_text("x")
    empty_ledger = ledger.FileLedger(str(tmp_path / "ledger"), {})
    updated_ledger = empty_ledger.adding(list_files(spark, tmp_path / "in"), 1, 0.0)
    (tmp_path / "in" / "new.csv").write_text("x")
    unread_df = updated_ledger.unread(list_files(spark, tmp_path / "in"))

    assert [row.file_path for row in unread_df.collect()] == [
        f"file:{tmp_path}/in/new.csv"
    ]
    assert plan_of(unread_df).index("LeftAnti") < plan_of(unread_df).index("Coalesce")


def create_file_selection(spark, folder: Path, num_files: int) -> FileSelection:
    folder.mkdir()
    for n in range(num_files):
        (folder / f"{n}.csv").write_text(str(n))
    return FileSelection(inline_or_materialize(list_files(spark, folder)))


def test_large_selection_avoids_listing_job_and_ignores_late_files(spark, tmp_path):
    folder = tmp_path / "a b+[é]%20"
    selection = create_file_selection(spark, folder, 40)
    expected = multiset((str(n),) for n in range(40))

    stages = collect_stage_metrics(spark, lambda: read_lines(selection))
    assert not [
        stage
        for stage in stages
        if "Listing leaf files" in stage.description().toString()
    ]

    initial_df = read_lines(selection)
    (folder / "late.csv").write_text("late")
    assert multiset(initial_df.select("line_text")) == expected
    assert multiset(read_lines(selection).select("line_text")) == expected


def test_partition_count_depends_on_total_size_not_file_count(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    lines_df = read_lines(
        create_file_selection(spark, tmp_path / "in", 70 * parallelism)
    )

    assert (lines_df.rdd.getNumPartitions(), lines_df.count()) == (
        parallelism,
        70 * parallelism,
    )


def test_hidden_folder_discovery_does_not_recurse_past_leaf_files(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "a.csv").write_text("x")
    requested_paths = []
    original_locate = storage._locate

    def spy_locate(session, path):
        requested_paths.append(path)
        return original_locate(session, path)

    monkeypatch.setattr(storage, "_locate", spy_locate)
    assert list_files(spark, tmp_path).count() == 1
    assert (
        max(len(Path(path).relative_to(tmp_path).parts) for path in requested_paths)
        == 2
    )


def test_small_files_use_binary_scan_and_preserve_bytes(spark, tmp_path):
    # The third line is intentionally malformed.
    raw_lines = [b"\xef\xbb\xbfid\r", b"", b"caf\xc3\xa9 \x00", b"a\rb"]
    (tmp_path / "a.csv").write_bytes(b"\n".join(raw_lines))
    lines_df = read_lines(
        FileSelection(inline_or_materialize(list_files(spark, tmp_path)))
    )

    assert multiset(lines_df.selectExpr("line_no", "binary(line_text)")) == multiset(
        enumerate(raw_lines, 1)
    )
    assert "FileScan binaryFile" in plan_of(
        lines_df
    ) and "FileScan text" not in plan_of(lines_df)


def test_small_files_with_skewed_sizes_are_balanced_across_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for n in range(70 * parallelism):
        (tmp_path / f"{n}.csv").write_text(
            f"{n:099}\n" * (20_000 if n < parallelism else 1)
        )
    lines_df = read_lines(
        FileSelection(inline_or_materialize(list_files(spark, tmp_path)))
    )
    partition_counts_df = (
        lines_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    row_counts = [count for _, count in partition_counts_df.collect()]

    assert sum(row_counts) == (20_000 + 69) * parallelism and max(row_counts) < 40_000
    assert lines_df.sparkSession is spark
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_hidden_folder_discovery_does_not_stat_local_files(
    spark, tmp_path, monkeypatch
):
    day_dir = tmp_path / "a b+[é]%20" / "_late" / "day"
    day_dir.mkdir(parents=True)
    for n in range(40):
        (day_dir / f"{n}.csv").write_text("x")
    match_counts = []
    original_locate = storage._locate

    def spy_locate(session, path):
        fs, hadoop_path = original_locate(session, path)
        match_counts.append(len(fs.globStatus(hadoop_path) or ()))
        return fs, hadoop_path

    monkeypatch.setattr(storage, "_locate", spy_locate)
    listing_df = list_files(spark, day_dir.parents[1])
    assert listing_df.count() == 40 and max(match_counts) == 1
    assert listing_df.sparkSession is spark


def test_listing_few_folders_runs_on_driver(spark, tmp_path):
    for n in range(40):
        (tmp_path / str(n % 8)).mkdir(exist_ok=True)
        (tmp_path / str(n % 8) / f"{n}.csv").write_text("x")

    assert not collect_stage_metrics(spark, lambda: list_files(spark, tmp_path))
    assert list_files(spark, tmp_path).count() == 40
