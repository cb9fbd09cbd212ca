"""Parse the raw lines of delimited files that use no quoting or escaping.

Each public parser takes a *lines* DataFrame with ``file_id``, ``line_no`` (1 is the header) and
``line_text``, with or without a trailing carriage return. Unlike Spark's CSV reader, these
functions never lose lines or trim values, and can report the line and field that are malformed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    bit_and,
    coalesce,
    col,
    count,
    explode,
    get,
    instr,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from lakeweir.functions.columns import quote, quote_identifiers
from lakeweir.functions.text import (
    INT_RANGE,
    ascii_lower,
    matches_type_pattern,
    parse_strictly,
    strip_trailing_char,
)

TAB = "\t"
LINE_ID = ("file_id", "line_no")

# Candidate types for type inference, narrowest first.
_INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp")
_FIELDS = "_fields"
_PLACES = "_places"
_WIDTH = "_width"
_FAULT = "_fault"


def is_record() -> Column:
    """Return a predicate that matches non-empty lines after the header."""
    return (col("line_no") > 1) & ~col("line_text").isin("", "\r")


def parse_by_position(
    lines: DataFrame, schema: StructType, sep: str = TAB
) -> DataFrame:
    """Parse each non-empty data line by field position, ignoring the header names.

    Extra fields are dropped. A missing, empty or malformed field becomes null without affecting
    the other fields in the record.
    """
    records = _record_lines(lines, sep, limit=len(schema) + 1)
    return records.select(*LINE_ID, *_values(schema, by_header=False))


def parse_by_header(lines: DataFrame, schema: StructType, sep: str = TAB) -> DataFrame:
    """Parse like :func:`parse_by_position`, but resolve columns by name from each file's header.

    Name matching ignores ASCII case, and columns missing from a file are null. Files without a
    header line produce no records.
    """
    lines_with_layout = lines.join(_get_header_layouts(lines, schema, sep), "file_id")
    return _record_lines(lines_with_layout, sep).select(
        *LINE_ID, *_values(schema, by_header=True)
    )


def validate_lines(
    lines: DataFrame, schema: StructType, sep: str = TAB, *, by_header: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split the non-empty data lines into valid records and rejected lines.

    A rejected line keeps its raw text and gets a ``reason``: ``field_count`` for the wrong number
    of fields, otherwise the error in its first invalid field, ``column_name``. That is ``empty``
    for an empty required field, or ``format`` for text that cannot be parsed as the field's type.

    :param by_header: validate each line against its file's header instead of the schema order.
    """
    if by_header:
        lines = lines.join(_get_header_layouts(lines, schema, sep), "file_id", "left")
    expected_count = col(_WIDTH) if by_header else len(schema)
    rejection = when(
        ~size(_FIELDS).eqNullSafe(expected_count),
        _rejection_struct("field_count", None),
    )
    for field, text in zip(schema, _texts(schema, by_header)):
        is_null = isnull(quote(field.name))
        reason = when(text != "", "format").otherwise("empty")
        if field.dataType == StringType():
            rejection = (
                rejection
                if field.nullable
                else rejection.when(is_null, _rejection_struct("empty", field.name))
            )
        elif field.nullable:
            rejection = rejection.when(
                is_null & (text != ""), _rejection_struct("format", field.name)
            )
        else:
            rejection = rejection.when(is_null, _rejection_struct(reason, field.name))

    # The explode blocks predicate pushdown, so the filters below reuse the parsed values. Spark
    # would otherwise push them below the parsing and re-split the line for every field they test.
    validated = (
        _record_lines(lines, sep)
        .select("*", *_values(schema, by_header))
        .withColumn(_FAULT, explode(array(rejection)))
    )
    valid = validated.where(isnull(_FAULT)).select(
        *LINE_ID, *quote_identifiers(schema.names)
    )
    rejected = validated.where(isnotnull(_FAULT)).select(
        *LINE_ID, f"{_FAULT}.*", "line_text"
    )
    return valid, rejected


def recover_by_header(
    rejected: DataFrame, lines: DataFrame, schema: StructType, sep: str = TAB
) -> DataFrame:
    """Revalidate rejected lines against their file's header in ``lines``; return valid records."""
    headers = lines.where("line_no = 1").select(*LINE_ID, "line_text")
    retry_lines = headers.union(rejected.select(headers.columns))
    recovered, _ = validate_lines(retry_lines, schema, sep, by_header=True)
    return recovered


def detect_header_drift(
    lines: DataFrame, expected_columns: Sequence[str], sep: str = TAB
) -> DataFrame:
    """Report the ``missing``, ``added`` and ``moved`` columns in each file's header."""
    expected_names = lit([name.lower() for name in expected_columns])
    expected_no = col("expected_no")
    actual_no = col("actual_no")
    drift_type = (
        when(actual_no.isNull(), "missing")
        .when(expected_no.isNull(), "added")
        .when(actual_no != expected_no, "moved")
    )
    return (
        _parse_headers(lines, sep, lower=True)
        .withColumn("column_name", explode(array_union("names", expected_names)))
        .withColumns(
            {
                "expected_no": _column_position(expected_names),
                "actual_no": _column_position(col("names")),
            }
        )
        .select(
            "file_id",
            "column_name",
            drift_type.alias("finding"),
            expected_no,
            actual_no,
        )
        .where("finding IS NOT NULL")
    )


def infer_types(lines: DataFrame, sep: str = TAB) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column in each file."""
    common_types_mask = bit_and(_compatible_types_mask(col("text")))
    narrowest_type = coalesce(
        *[
            when(common_types_mask.bitwiseAND(_to_bitmask(name)) != 0, name)
            for name in _INFERRED_TYPES
        ]
    )
    column_stats = (
        _record_lines(lines, sep)
        # A non-outer explode would make Spark split each line again to check for an empty array.
        .select("file_id", posexplode_outer(_FIELDS).alias("place", "text"))
        .where("text != ''")
        .groupBy("file_id", "place")
        .agg(count("*").alias("filled_values"), narrowest_type.alias("inferred_type"))
    )
    return (
        _parse_headers(lines, sep)
        .select("file_id", posexplode("names").alias("place", "column_name"))
        .join(column_stats, ["file_id", "place"], "left")
        .fillna({"filled_values": 0, "inferred_type": "string"})
        .withColumn("column_no", col("place") + 1)
        .select("file_id", "column_no", "column_name", "filled_values", "inferred_type")
    )


def _compatible_types_mask(text: Column) -> Column:
    """Return a bitmask of compatible types. Cheap checks first select the only possible format."""
    as_bigint = text.try_cast("bigint")
    integer_mask = (
        when(as_bigint.between(*INT_RANGE), _to_bitmask("int", "bigint", "double"))
        .when(as_bigint.isNotNull(), _to_bitmask("bigint", "double"))
        .otherwise(_to_bitmask("double"))
    )

    def mask_if_valid(sql_type: str, mask: int) -> Column:
        return when(parse_strictly(text, sql_type).isNotNull(), mask).otherwise(0)

    return (
        when(text >= "A", 0)
        .when(
            text.contains(":"), mask_if_valid("timestamp_ntz", _to_bitmask("timestamp"))
        )
        .when(
            instr(text, "-") > 1,
            mask_if_valid("date", _to_bitmask("date", "timestamp")),
        )
        .when(~matches_type_pattern(text, "double"), 0)
        .when(text.contains("."), _to_bitmask("double"))
        .otherwise(integer_mask)
    )


def _to_bitmask(*types: str) -> int:
    return sum(1 << _INFERRED_TYPES.index(name) for name in types)


def _split(text: Column, sep: str, limit: int = -1) -> Column:
    """Split a line into fields. With a ``limit``, the last field holds the rest of the line."""
    return split(strip_trailing_char(text, "\r"), re.escape(sep), limit)


def _record_lines(lines: DataFrame, sep: str, limit: int = -1) -> DataFrame:
    return lines.where(is_record()).withColumn(
        _FIELDS, _split(col("line_text"), sep, limit)
    )


def _parse_headers(lines: DataFrame, sep: str, *, lower: bool = False) -> DataFrame:
    text = regexp_replace("line_text", "\\A\N{BYTE ORDER MARK}", "")
    names = _split(ascii_lower(text) if lower else text, sep)
    return lines.where("line_no = 1").select("file_id", names.alias("names"))


def _get_header_layouts(lines: DataFrame, schema: StructType, sep: str) -> DataFrame:
    """Return each file's header field count and the header index of each schema column."""
    indices = [
        array_position("names", name.lower()).cast("int") - 1 for name in schema.names
    ]
    return _parse_headers(lines, sep, lower=True).select(
        "file_id", size("names").alias(_WIDTH), array(*indices).alias(_PLACES)
    )


def _texts(schema: StructType, by_header: bool) -> list[Column]:
    return [
        get(_FIELDS, col(_PLACES)[i] if by_header else i) for i in range(len(schema))
    ]


def _values(schema: StructType, by_header: bool) -> list[Column]:
    return [
        parse_strictly(text, field.dataType.simpleString()).alias(field.name)
        for field, text in zip(schema, _texts(schema, by_header))
    ]


def _rejection_struct(reason: str | Column, column: str | None) -> Column:
    name = lit(column and column.lower()).cast("string")
    return struct(lit(reason).alias("reason"), name.alias("column_name"))


def _column_position(names: Column) -> Column:
    return nullif(array_position(names, col("column_name")), lit(0)).cast("int")
