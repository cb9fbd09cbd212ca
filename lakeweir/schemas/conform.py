"""Enforce a declared schema on a batch. Columns are matched by name, ignoring case."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    inline,
    isnull,
    lit,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lakeweir.errors import SchemaError
from lakeweir.functions.columns import quote, quote_identifiers, sql_string_literal
from lakeweir.functions.text import INT_RANGE
from lakeweir.functions.times import to_utc
from lakeweir.schemas.avro import DeclaredSchema


def build_cast_sql(expr: str, source_type: DataType, field: StructField) -> str:
    """Build SQL that casts an expression to the field's type.

    A value that cannot be cast fails the job, whether or not the session is in ANSI mode.
    """
    if source_type == field.dataType:
        return expr
    sql_type = field.dataType.simpleString()
    error_prefix = sql_string_literal(f"column {field.name} ({sql_type}) cannot hold ")
    error_expr = f"raise_error(concat({error_prefix}, string({expr})))"
    return f"coalesce(try_cast({expr} AS {sql_type}), if({expr} IS NULL, NULL, {error_expr}))"


def select_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. Drop all other columns."""
    source_fields = _fields_by_name(df)
    if missing := [name for name in schema.names if name.lower() not in source_fields]:
        raise SchemaError(f"the batch lacks the columns {missing}")
    columns = []
    for field in schema:
        source_field = source_fields[field.name.lower()]
        cast_expr = build_cast_sql(
            quote(source_field.name), source_field.dataType, field
        )
        columns.append(f"{cast_expr} AS {quote(field.name)}")
    return df.selectExpr(*columns)


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`select_columns`, but raise on extra columns instead of dropping them."""
    expected_names = {name.lower() for name in schema.names}
    if extra := [name for name in df.columns if name.lower() not in expected_names]:
        raise SchemaError(f"the batch has the surplus columns {extra}")
    return select_columns(df, schema)


def conform(
    df: DataFrame, schema: StructType, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast a batch to a schema without failing on mismatches.

    Values that cannot be cast become null and are counted in ``lost_values``. Missing columns are
    filled with nulls. Undeclared columns are dropped unless listed in ``keep``.
    """
    source_fields = _fields_by_name(df)
    columns, cast_failures = [], []
    for field in schema:
        source = source_fields.get(field.name.lower())
        value = col(quote(source.name)) if source else lit(None)
        converted = _try_cast(
            value, source.dataType if source else NullType(), field.dataType
        )
        columns.append(converted.alias(field.name))
        if source and field.dataType not in (source.dataType, StringType()):
            cast_failures.append(value.isNotNull() & converted.isNull())
    return df.select(
        *quote_identifiers(keep),
        *columns,
        _count_true(cast_failures).alias("lost_values"),
    )


def fill_defaults(
    df: DataFrame, schema: DeclaredSchema, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform a batch and fill its nulls with declared defaults, counted in ``defaults_used``."""
    defaults = {
        field.name: _default(schema.defaults[field.name], field.dataType)
        for field in schema.columns
        if schema.defaults.get(field.name) is not None
    }
    return (
        conform(df, schema.columns, keep=keep)
        .drop("lost_values")
        .withColumn(
            "defaults_used",
            _count_true([isnull(name) for name in quote_identifiers(defaults)]),
        )
        .withColumns(
            {name: coalesce(quote(name), value) for name, value in defaults.items()}
        )
    )


def count_violations(df: DataFrame, schema: StructType) -> DataFrame:
    """Count nulls and empty strings in each non-nullable column in a single pass."""
    source_fields = _fields_by_name(df)
    counts = []
    for name in [field.name for field in schema if not field.nullable]:
        source_field = source_fields.get(name.lower())
        value = col(quote(source_field.name)) if source_field else lit(None)
        is_string = source_field is not None and source_field.dataType == StringType()
        counts.append(
            struct(
                lit(name),
                count("*"),
                count_if(value.isNull()),
                count_if(value == "" if is_string else lit(False)),
            )
        )
    result_ddl = (
        "column_name string, rows_checked bigint, null_rows bigint, empty_rows bigint"
    )
    totals_df = df.agg(
        array(*counts).cast(f"array<struct<{result_ddl}>>").alias("counts")
    )
    return totals_df.select(inline("counts"))


def _fields_by_name(df: DataFrame) -> dict[str, StructField]:
    return {field.name.lower(): field for field in df.schema}


def _try_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Apply ``try_cast``, range-checking long-to-int to avoid a caught exception per overflow."""
    if (source_type, target_type) == (LongType(), IntegerType()):
        value = when(value.between(*INT_RANGE), value)
    return value.try_cast(target_type)


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(0))


def _default(value: Any, dtype: DataType) -> Column:
    """Convert an Avro default to a column. Dates are epoch days, timestamps epoch microseconds."""
    if isinstance(value, int) and dtype == DateType():
        return date_from_unix_date(lit(value))
    if isinstance(value, int) and dtype == TimestampNTZType():
        return to_utc(timestamp_micros(lit(value)))
    return lit(value).cast(dtype)
