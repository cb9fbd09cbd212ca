"""Tests for parsing Avro schemas and enforcing them on batches."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from lakeweir.errors import SchemaError
from lakeweir.operators.transform import apply_transform
from lakeweir.schemas.avro import DeclaredSchema
from lakeweir.schemas.conform import conform, count_violations, fill_defaults
from tests.support import multiset, create_df, plan_of

AVRO_DATE_TYPE = {"type": "int", "logicalType": "date"}


def parse_declared_schema(*fields: dict, strict: bool = False) -> DeclaredSchema:
    return DeclaredSchema.parse(json.dumps({"fields": fields}), strict=strict)


@pytest.mark.parametrize(
    ("avro_type", "column_type", "nullable"),
    [
        ("long", "bigint", False),
        ("bytes", "string", False),
        ("timestamp-micros", "timestamp_ntz", False),
        (["float"], "float", False),
        (["null", "boolean", "int"], "boolean", True),
        (AVRO_DATE_TYPE, "date", True),
        ([AVRO_DATE_TYPE], "date", False),
    ],
)
def test_type_mapping(avro_type, column_type, nullable):
    (column,) = parse_declared_schema({"name": "a", "type": avro_type}).columns

    assert (column.dataType.simpleString(), column.nullable) == (column_type, nullable)


@pytest.mark.parametrize(
    "avro_type", [None, ["null"], {"type": "array", "items": "int"}, "bytes"]
)
def test_rejects_unsupported_types(avro_type):
    with pytest.raises(SchemaError, match="unsupported"):
        parse_declared_schema({"name": "a", "type": avro_type}, strict=True)


def test_rejects_invalid_schemas():
    duplicate_fields = [{"name": "a", "type": "int"}, {"name": "A", "type": "int"}]
    for fields in ([], [{"type": "int"}], duplicate_fields):
        with pytest.raises(SchemaError):
            parse_declared_schema(*fields)


def test_failed_casts_become_null_and_are_counted(spark):
    source_schema = "ID bigint, day string, extra int"
    batch_df = create_df(
        spark, source_schema, (2**31, "soon", 1), (None, "2025-03-01", 2)
    )
    target_schema = StructType.fromDDL("id int, day date, gift boolean")

    assert multiset(conform(batch_df, target_schema)) == multiset(
        [(None, None, None, 2), (None, date(2025, 3, 1), None, 0)]
    )


def test_defaults_fill_only_nulls(spark):
    schema = parse_declared_schema(
        {"name": "units", "type": "int", "default": 1},
        {"name": "day", "type": AVRO_DATE_TYPE, "default": 1},
        {"name": "at", "type": "timestamp-micros", "default": 1},
        {"name": "note", "type": ["null", "string"], "default": None},
    )
    filled_df = fill_defaults(create_df(spark, "units int", (0,), (None,)), schema)

    defaults = (date(1970, 1, 2), datetime(1970, 1, 1, 0, 0, 0, 1), None)
    assert multiset(filled_df) == multiset([(0, *defaults, 2), (1, *defaults, 3)])


def test_violations_are_counted_for_required_columns(spark):
    schema = StructType.fromDDL(
        "name string NOT NULL, absent int NOT NULL, optional int"
    )
    counts_df = count_violations(
        create_df(spark, "name string", ("",), (" ",), (None,)), schema
    )

    assert multiset(counts_df) == multiset([("name", 3, 1, 1), ("absent", 3, 3, 0)])


def test_transform_pushes_down_to_scan_and_leaves_no_temp_view(spark, tmp_path):
    create_df(spark, "a int, b int", (1, 2), (3, 4)).write.parquet(
        str(tmp_path / "batch")
    )
    batch_df = spark.read.parquet(str(tmp_path / "batch"))
    query = "WITH big AS (SELECT a FROM temp_view WHERE a > 1) SELECT a, ';' FROM big; -- the end"
    result_df = apply_transform(batch_df, query)

    assert multiset(result_df) == multiset([(3, ";")])
    assert "GreaterThan(a,1)" in plan_of(result_df) and "struct<a:int>" in plan_of(
        result_df
    )
    assert not [table for table in spark.catalog.listTables() if table.isTemporary]
    assert apply_transform(batch_df, " ") is batch_df
