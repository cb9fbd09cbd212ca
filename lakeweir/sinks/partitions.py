"""Encode partition values as folder names.

Spark's default partition encoding is lossy: null and the empty string share a folder, ``07`` can
be read back as 7, and ``bx`` collides with ``BX`` on a case-insensitive file system. Each folder is
therefore named with a *label*: a readable prefix, a dash and the hex-encoded value, such as
``BX-4258``. Values too long for a file name are labelled with their hash instead.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    substring_index,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from lakeweir.functions.columns import quote

_MAX_VALUE_BYTES = 64
_NULL, _HASHED = "null", "sha256."
_LOSSLESS_STRING_TYPES = (
    StringType,
    IntegralType,
    BooleanType,
    DateType,
    TimestampNTZType,
)


def label_columns(fields: Sequence[StructField]) -> list[str]:
    """Return the names of the hidden partition label columns."""
    return [f"_part{level}" for level in range(len(fields))]


def build_labels(
    fields: Sequence[StructField], within: str | None = None
) -> dict[str, Column]:
    """Build the label expressions from top-level columns, or from the struct column ``within``."""
    values = [col(within)[f.name] if within else col(quote(f.name)) for f in fields]
    return dict(zip(label_columns(fields), map(_encode_label, values, fields)))


def partition_path(fields: Sequence[StructField], within: str | None = None) -> Column:
    """Return each row's relative partition path, which is empty for an unpartitioned table."""
    segments = [
        concat(lit(f"{name}="), label)
        for name, label in build_labels(fields, within).items()
    ]
    return concat_ws("/", *segments)


def hashed_labels(partition: str) -> tuple[str, ...]:
    """Return the label columns whose values are hashed in a relative partition path."""
    segments = (segment.partition("=") for segment in partition.split("/"))
    return tuple(name for name, _, label in segments if label.startswith(_HASHED))


def values_from_labels(
    fields: Sequence[StructField], hashed_columns: Collection[str]
) -> dict[str, Column]:
    """Return expressions that decode partition columns from their labels, where this is lossless.

    This enables partition pruning: Spark applies a filter on a decoded column to the folder names
    before opening any file. Other columns are read from the data files, which store every column.
    """
    return {
        field.name: _decode_label(col(name), field)
        for name, field in zip(label_columns(fields), fields)
        if isinstance(field.dataType, _LOSSLESS_STRING_TYPES)
        and name not in hashed_columns
    }


def _encode_label(value: Column, field: StructField) -> Column:
    if field.dataType == TimestampType():
        value = unix_micros(value)
    text = value.cast("string")
    readable_prefix = regexp_extract(text, "[A-Za-z0-9][A-Za-z0-9-]*", 0)
    return (
        when(text.isNull(), _NULL)
        .when(
            octet_length(text) > _MAX_VALUE_BYTES, concat(lit(_HASHED), sha2(text, 256))
        )
        .otherwise(concat(readable_prefix, lit("-"), F.hex(text)))
    )


def _decode_label(label: Column, field: StructField) -> Column:
    text = unhex(substring_index(label, "-", -1)).cast("string")
    return when(label != _NULL, text.cast(field.dataType))
