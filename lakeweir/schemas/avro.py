"""Convert Avro schema files to Spark table schemas."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    posexplode_outer,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lakeweir import storage
from lakeweir.errors import SchemaError
from lakeweir.functions.documents import (
    is_object,
    get_json_type,
    get_json_field,
    parse_json_document,
    get_json_string,
)

# Spark type for each supported Avro type name. Timestamps are UTC, stored without a time zone.
NAMED_TYPES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp-micros": TimestampNTZType(),
}
LOGICAL_TYPES = ("date", "timestamp-micros")


@dataclass(frozen=True)
class DeclaredSchema:
    """The columns and default values declared in a schema file."""

    columns: StructType
    defaults: Mapping[str, Any]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, *, strict: bool = False
    ) -> DeclaredSchema:
        """Read a schema file; see :meth:`parse`."""
        return cls.parse(storage.read_text(spark, path), strict=strict)

    @classmethod
    def parse(cls, text: str, *, strict: bool = False) -> DeclaredSchema:
        """Parse an Avro record schema from JSON.

        A union resolves to its first non-null member. A column is nullable if its type is a JSON
        object or a union containing ``null``. Unknown type names fall back to string, or are
        rejected if ``strict`` is set. Nested and other complex types are always rejected.
        """
        fields = _parse_fields(text)
        columns = StructType([_column(field, strict) for field in fields])
        if len({name.lower() for name in columns.names}) < len(columns):
            raise SchemaError(f"the schema repeats a field name: {columns.names}")
        defaults = {
            field["name"]: field["default"] for field in fields if "default" in field
        }
        return cls(columns, defaults)


def describe_schemas(registry_df: DataFrame) -> DataFrame:
    """Return one row per field for each schema in a registry (``schema_name``, ``schema_json``).

    Unlike :meth:`DeclaredSchema.parse`, this reports errors instead of raising: an unmappable field
    gets the type ``unsupported``, and a schema with no usable fields yields one ``invalid`` row.
    """
    fields = get_json_field(parse_json_document(col("schema_json")), "fields").try_cast(
        "array<variant>"
    )
    avro_type = col("declared")
    members = col("members")
    is_field = col("position").isNotNull()
    column_type = when(is_field, _type_label(col("chosen"))).otherwise("invalid")
    nullable = coalesce(
        array_size(members) > array_size("others"), is_object(avro_type)
    )
    return (
        registry_df.select(
            "schema_name", posexplode_outer(fields).alias("position", "field")
        )
        .withColumn("declared", get_json_field(col("field"), "type"))
        .withColumn("members", avro_type.try_cast("array<variant>"))
        .withColumn(
            "others", F.filter(members, lambda member: to_json(member) != '"null"')
        )
        .withColumn(
            "chosen", when(members.isNull(), avro_type).otherwise(get("others", 0))
        )
        .select(
            "schema_name",
            coalesce(col("position") + 1, lit(0)).alias("field_no"),
            get_json_string(col("field"), "name").alias("field_name"),
            column_type.alias("column_type"),
            when(is_field, nullable).alias("nullable"),
        )
    )


def _parse_fields(text: str) -> list[dict]:
    try:
        record = json.loads(text)
    except ValueError as error:
        raise SchemaError(f"the schema is not valid JSON: {error}") from error
    fields = record.get("fields") if isinstance(record, dict) else None
    if not isinstance(fields, list) or not fields:
        raise SchemaError("the schema has no list of fields")
    if not all(
        isinstance(field, dict) and isinstance(field.get("name"), str)
        for field in fields
    ):
        raise SchemaError("every field of the schema needs a name")
    return fields


def _column(field: dict, strict: bool) -> StructField:
    avro_type = field.get("type")
    if isinstance(avro_type, list):
        candidates = [item for item in avro_type if item != "null"]
        nullable = "null" in avro_type
    else:
        candidates = [avro_type]
        nullable = isinstance(avro_type, dict)
    match candidates:
        case [{"logicalType": name}, *_] if name in LOGICAL_TYPES:
            return StructField(field["name"], NAMED_TYPES[name], nullable)
        case [str(name), *_] if name in NAMED_TYPES or not strict:
            return StructField(
                field["name"], NAMED_TYPES.get(name, StringType()), nullable
            )
    raise SchemaError(
        f"field {field['name']!r} has the unsupported type {json.dumps(avro_type)}"
    )


def _type_label(avro_type: Column) -> Column:
    labels = map_from_arrays(
        lit(list(NAMED_TYPES)),
        lit(
            [
                dtype.simpleString().removesuffix("_ntz")
                for dtype in NAMED_TYPES.values()
            ]
        ),
    )
    label = coalesce(
        try_element_at(labels, avro_type.try_cast("string")), lit("string")
    )
    logical_type = get_json_string(avro_type, "logicalType")
    return (
        when(get_json_type(avro_type) == "STRING", label)
        .when(logical_type.isin(*LOGICAL_TYPES), try_element_at(labels, logical_type))
        .otherwise("unsupported")
    )
