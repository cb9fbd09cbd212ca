"""Tests for metadata file I/O and shared storage."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from lakeweir import storage
from lakeweir.errors import LoadError
from lakeweir.sinks.warehouse import Warehouse
from lakeweir.sources.ledger import FileLedger
from lakeweir.workspace import SHARED_FOLDER_SETTING, SHARED_MOUNTS_SETTING, staged
from tests.support import multiset, session_settings


def test_write_text_replaces_entire_file_and_leaves_no_temp_file(spark, tmp_path):
    path = str(tmp_path / "new" / "state.json")
    with pytest.raises(FileNotFoundError):
        storage.read_text(spark, path)
    for text in ("a longer first text", "caf\u00e9"):
        storage.write_text(spark, f"file://{path}", text)

    assert storage.read_text(spark, path) == "caf\u00e9"
    assert [file.name for file in (tmp_path / "new").iterdir()] == ["state.json"]


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    path = str(tmp_path / "commit.json")
    with ThreadPoolExecutor(6) as pool:
        write_results = list(
            pool.map(
                lambda n: storage.write_text_if_absent(spark, path, str(n)), range(6)
            )
        )

    assert write_results.count(True) == 1
    assert storage.read_text(spark, path) == str(write_results.index(True))


def test_staged_dataframe_is_materialized_in_shared_storage_and_cleaned_up(spark):
    random_ids_df = spark.range(20).selectExpr(
        "java_method('java.util.UUID', 'randomUUID') AS id"
    )
    with staged(random_ids_df) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert multiset(staged_df) == multiset(staged_df.select("*"))
        assert staged_file.is_relative_to(spark.conf.get(SHARED_FOLDER_SETTING))

    assert not staged_file.parent.exists() and staged_file.parent.parent.exists()


def test_rejects_local_warehouse_or_ledger_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    warehouse = Warehouse(spark, str(tmp_path))

    with pytest.raises(LoadError, match="is local"):
        warehouse.table("lake.shop.orders")
    with pytest.raises(LoadError, match="is local"):
        FileLedger(str(tmp_path), {}).adding(spark.range(1), 1, 0.0)
    assert Warehouse(spark, spark.conf.get(SHARED_FOLDER_SETTING)).table(
        "lake.shop.orders"
    )
    with session_settings(spark, {SHARED_MOUNTS_SETTING: f"/elsewhere,{tmp_path}"}):
        assert warehouse.table("lake.shop.orders")
