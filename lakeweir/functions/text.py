"""Strict parsing of strings into typed values.

Spark's casts are lenient: they trim whitespace, accept ``1e3`` and parse ``2025-3`` as a date.
Such values indicate a broken feed, so anything not in the exact format is parsed as null.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, substring, translate, when

INT_RANGE = (-(2**31), 2**31 - 1)

_INTEGER = r"-?[0-9]+"
_NUMBER = _INTEGER + r"(?:\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"

# The regex that a string must match to be parsed as each SQL type.
TYPE_PATTERNS = {
    "boolean": "true|false",
    "int": _INTEGER,
    "bigint": _INTEGER,
    "float": _NUMBER,
    "double": _NUMBER,
    "date": _DATE,
    "timestamp": _TIMESTAMP,
    "timestamp_ntz": _TIMESTAMP,
}


def matches_type_pattern(text: Column, sql_type: str) -> Column:
    """Check whether the whole string matches the type's pattern. It may still be out of range."""
    return text.rlike(rf"\A(?:{TYPE_PATTERNS[sql_type]})\z")


def parse_strictly(text: Column, sql_type: str) -> Column:
    """Cast text to ``sql_type``, returning null if it is empty, malformed or out of range."""
    if sql_type == "string":
        return when(text != "", text)
    return when(matches_type_pattern(text, sql_type), text.try_cast(sql_type))


def strip_trailing_char(text: Column, character: str) -> Column:
    """Remove one trailing occurrence of an ASCII character, if present.

    Slicing by bytes avoids the two full string scans needed to slice by characters.
    """
    stripped_length = octet_length(text) - text.endswith(character).cast("int")
    return substring(text.cast("binary"), 1, stripped_length).cast("string")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
