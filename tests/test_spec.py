"""Tests for job spec validation, which does not require Spark."""

from __future__ import annotations

import json

import pytest

from lakeweir.errors import SpecError
from lakeweir.functions.documents import parse_json_document, get_json_string
from lakeweir.plans.spec import JobSpec
from lakeweir.sinks.catalog import table_properties
from lakeweir.sinks.definition import TableDefinition
from tests.support import create_df
from pyspark.sql.types import StructType

TARGET = {"catalog_name": "lake", "database": "shop", "table_name": "orders"}


def parse(source: dict | None = None, target: dict | None = None) -> JobSpec:
    input_config = {"type": "CSV", "path": "s3://bucket/raw/", **(source or {})}
    output_config = {**TARGET, **(target or {})}
    return JobSpec.parse(
        json.dumps({"input_config": input_config, "output_config": output_config})
    )


def test_defaults():
    spec = parse({"mode": "FULL", "commit_checkpoint": None}, {"table_type": "hybrid"})

    assert (spec.input.type, spec.full_refresh, spec.commit_checkpoint) == (
        "csv",
        False,
        True,
    )
    output = spec.output
    assert (output.mode, output.table_type, output.compression) == (
        "append",
        "COW",
        "zstd",
    )
    assert (output.table, output.partition_by) == ("lake.shop.orders", ())


def test_settings_are_resolved():
    spec = parse(
        {"protocol": "s3a", "commit_checkpoint": "true"}, {"partition": "year, state"}
    )

    assert spec.input.path == "s3a://bucket/raw/"
    assert not spec.commit_checkpoint, "only the boolean true commits"
    assert spec.output.partition_by == ("year", "state")


def test_minio_config_maps_to_spark_conf():
    # These are dummy credentials for testing.
    minio_config = {
        "endpoint_url": "http://store.example",
        "access_key": "id",
        "secret_key": "secret",
    }

    spark_conf = parse({"minio_config": minio_config}).spark
    assert spark_conf["spark.hadoop.fs.s3a.endpoint"] == minio_config["endpoint_url"]


@pytest.mark.parametrize(
    ("source", "target", "problem"),
    [
        ({"type": "xml"}, {}, "source_type"),
        ({"path": ""}, {}, "path"),
        ({"path": "gs://bucket/raw"}, {}, "path"),
        ({"type": "table"}, {}, "catalog_name"),
        ({"line_parser": "position"}, {}, "schema"),
        ({"quarantine_table": "lake.shop.bad"}, {}, "quarantine_table"),
        ({"max_bytes_per_run": 0}, {}, "max_bytes_per_run"),
        ({}, {"mode": "Append"}, "write_mode"),
        ({}, {"mode": "merge"}, "merge_query"),
    ],
)
def test_spec_error_identifies_invalid_setting(source, target, problem):
    with pytest.raises(SpecError) as exc_info:
        parse(source, target)
    assert exc_info.value.problem == problem


@pytest.mark.parametrize("text", ["", "[]", '{"input_config": {"type": "cs'])
def test_spec_must_be_json_object(text):
    with pytest.raises(SpecError, match="JSON"):
        JobSpec.parse(text)


def test_table_type_maps_to_table_properties():
    definition = TableDefinition(
        StructType(), table_type="mor", properties={"owner": "shop"}
    )
    properties = table_properties(definition)

    assert properties["write.merge.mode"] == "merge-on-read"
    assert (properties["write.parquet.compression-codec"], properties["owner"]) == (
        "zstd",
        "shop",
    )


def test_json_column_parsing_matches_spec_parsing(spark):
    valid = [
        '{"a": 1, "a": 2}',
        '{"b": {"x": 1, "x": 2}, "a": 9007199254740993}',
        '{"a": "<"}',
    ]
    # These inputs are intentionally malformed.
    invalid = [
        '{"a": 1, "a": 2',
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1, "a": 2} x',
        '{"a": 1,}',
        "",
        None,
    ]
    json_df = create_df(spark, "text string", *[(text,) for text in valid + invalid])
    result_df = json_df.select(
        "text", get_json_string(parse_json_document(json_df["text"]), "a")
    )

    expected = {text: str(json.loads(text)["a"]) for text in valid}
    assert dict(result_df.collect()) == expected | dict.fromkeys(invalid)
