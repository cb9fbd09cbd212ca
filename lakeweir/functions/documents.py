"""Column expressions for parsing and querying JSON documents.

Documents are parsed to ``variant``, which preserves each value's JSON type, so ``true`` and
``"true"`` remain distinct and large numeric ids do not lose precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    schema_of_variant,
    size,
    try_parse_json,
    try_reflect,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Gson is bundled with Spark and drops duplicate keys when it re-serializes a document.
_GSON_PARSE_METHOD = ("com.google.gson.JsonParser", "parseString")


def parse_json_document(text: Column) -> Column:
    """Parse text as JSON, returning null unless the entire string is a single valid value.

    For duplicate keys, the last value is kept.
    """
    # Spark ignores text after the first value; wrapping it in an array makes that a parse error.
    wrapped = concat(lit("["), text, lit(",0]"))
    is_valid = from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS).isNotNull()
    reserialized = when(is_valid, try_reflect(*map(lit, _GSON_PARSE_METHOD), wrapped))
    parsed = coalesce(try_parse_json(wrapped), try_parse_json(reserialized))
    elements = try_variant_get(parsed, "$", "array<variant>")
    return when(size(elements) == 2, get(elements, 0))


def get_json_field(document: Column, path: str) -> Column:
    """Extract the value at a dotted path as a ``variant``."""
    return try_variant_get(document, f"$.{path}", "variant")


def get_json_string(document: Column, path: str) -> Column:
    """Extract the value at a dotted path as a string; null if it is missing or JSON null."""
    return try_variant_get(document, f"$.{path}", "string")


def get_json_type(value: Column) -> Column:
    """Return ``OBJECT``, ``ARRAY``, ``STRING``, ``BOOLEAN``, a numeric type or ``VOID`` if absent."""
    return coalesce(regexp_extract(schema_of_variant(value), "^[A-Z]+", 0), lit("VOID"))


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object. Never returns null."""
    return get_json_type(value) == "OBJECT"


def get_json_number(document: Column, path: str) -> Column:
    """Extract the number at a dotted path; null for other types, including numeric strings."""
    value = get_json_field(document, path)
    return when(
        get_json_type(value).isin("BIGINT", "DECIMAL", "DOUBLE"),
        value.try_cast("double"),
    )
