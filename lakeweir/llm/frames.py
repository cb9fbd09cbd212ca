"""DataFrame and column helpers shared by the operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    from_json,
    get,
    lit,
    transform,
    when,
)

BROADCAST_BYTES = 16 << 20


def broadcast_if_small(staged_df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized join input if it fits in ``BROADCAST_BYTES``.

    Without the hint, Spark detects a small side only after shuffling the other (here, the texts).
    Larger inputs use a shuffle join, where Spark can split skewed keys as both sides are scans.
    """
    total_bytes = staged_df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(staged_df) if total_bytes <= BROADCAST_BYTES else staged_df


def array_literal(values: Iterable, element_type: str = "bigint") -> Column:
    """Build an array literal that is sent to Spark in a single call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def search_sorted(
    ascending: Sequence, value: Column, element_type: str = "bigint"
) -> Column:
    """Count the sorted constants in ``ascending`` that are <= ``value``, using binary search."""
    lookup = array_literal(ascending, element_type)
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(ascending).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(lookup, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it per element."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the DataFrame's columns."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
