"""Tests for session catalog tables and reads through a table format's catalog."""

from __future__ import annotations

import uuid
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.types import StructType

from lakeweir.errors import CheckpointError
from lakeweir.operators.merge import upsert
from lakeweir.sinks.catalog import CatalogTable
from lakeweir.sinks.definition import TableDefinition
from lakeweir.sinks.warehouse import Warehouse
from lakeweir.sources.tables import LAST_PROCESSED_SNAPSHOT_KEY, TableSource
from tests.support import multiset, input_file_names, create_df, session_settings

SCHEMA = "id int, units int, state string"
STATES = ["A", "B", "C", None, "", " x", "07", "a/b", "\N{EURO SIGN}", "x" * 400]
INITIAL_ROWS = [(n, 1, state) for n, state in enumerate(STATES)]
UPSERT = upsert(["id"], ["units"], delete_when="source.units < 0")


@pytest.fixture
def create(spark):
    def create_table(*partition_by: str):
        table = Warehouse(spark).table(
            f"spark_catalog.default.items_{uuid.uuid4().hex}"
        )
        schema = StructType.fromDDL(SCHEMA)
        properties = {"team": "shop"}
        table.create_if_missing(
            TableDefinition(schema, partition_by, properties=properties)
        )
        table.append(create_df(spark, SCHEMA, *INITIAL_ROWS))
        return table

    return create_table


def test_table_properties_and_values_round_trip(spark, create):
    table = create("state")
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect())

    write_modes = {
        properties[f"write.{operation}.mode"]
        for operation in ("delete", "update", "merge")
    }
    assert (properties["format-version"], properties["team"]) == ("2", "shop")
    assert write_modes == {"copy-on-write"}
    assert multiset(table.read()) == multiset(INITIAL_ROWS)
    assert all(
        name.endswith(".zstd.parquet")
        for name in input_file_names(spark.table(table.name))
    )


def test_overwrite_drops_old_partitions_in_dynamic_overwrite_mode(spark, create):
    table = create("state")
    conf_key = "spark.sql.sources.partitionOverwriteMode"
    with session_settings(spark, {conf_key: "dynamic"}):
        table.overwrite(table.read().where("state = 'B'"))
        assert spark.conf.get(conf_key).lower() == "dynamic"

    assert multiset(table.read()) == multiset([INITIAL_ROWS[1]])
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 1


@pytest.mark.parametrize("partition_by", [(), ("state",)])
def test_merge_updates_deletes_and_inserts_rows(spark, create, partition_by):
    table = create(*partition_by)
    files_before = input_file_names(spark.table(table.name).where("state = 'C'"))
    changes = [(0, 5, "B"), (5, 5, "A new one"), (None, 5, "B")]
    table.merge(
        create_df(spark, SCHEMA, *changes, *[(n, -1, None) for n in (3, 4, 8, 9)]),
        UPSERT,
    )

    assert multiset(table.read()) == multiset(
        [*changes, *(INITIAL_ROWS[n] for n in (1, 2, 6, 7))]
    )
    assert (
        not partition_by
        or input_file_names(spark.table(table.name).where("state = 'C'"))
        == files_before
    )


def test_failed_rewrite_preserves_staged_rows(spark, create, monkeypatch):
    table = create()

    def fail_insert(*_, **__):
        raise OSError("the store went away")

    monkeypatch.setattr(DataFrameWriter, "insertInto", fail_insert)
    with pytest.raises(OSError) as exc_info:
        table.merge(create_df(spark, SCHEMA, (0, -1, None)), UPSERT)

    staging_path = Path(exc_info.value.__notes__[0].rpartition(" ")[2])
    assert multiset(spark.read.parquet(str(staging_path))) == multiset(INITIAL_ROWS[1:])


def test_table_source_reads_snapshot_range_from_table_history(spark, monkeypatch):
    # Stub the table format's metadata tables. Snapshot 5 was rolled back.
    history = [
        (snapshot_id, datetime(2025, 3, day))
        for day, snapshot_id in enumerate([9, 5, 9, 7], 1)
    ]
    metadata = {
        "history": create_df(
            spark, "snapshot_id long, made_current_at timestamp_ntz", *history
        ),
        "snapshots": create_df(
            spark, "snapshot_id long, parent_id long", (9, None), (5, 9), (7, 9)
        ),
    }
    table = CatalogTable(spark, "ice.shop.orders")
    read_options = []
    monkeypatch.setattr(
        spark, "table", lambda name: metadata[name.removeprefix(f"{table.name}.")]
    )
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda self, **kwargs: read_options.append(kwargs) or self,
    )
    monkeypatch.setattr(DataFrameReader, "table", lambda _, name: name)

    for position in ({}, {LAST_PROCESSED_SNAPSHOT_KEY: 9}):
        (batch,) = TableSource(table).batches(position)
        assert (batch.rows, batch.position) == (
            "`ice`.`shop`.`orders`",
            {LAST_PROCESSED_SNAPSHOT_KEY: 7},
        )
    assert read_options == [
        {"versionAsOf": 7},
        {"start-snapshot-id": 9, "end-snapshot-id": 7},
    ]
    with pytest.raises(CheckpointError):
        list(TableSource(table).batches({LAST_PROCESSED_SNAPSHOT_KEY: 5}))
