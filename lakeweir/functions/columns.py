"""Helpers for SQL quoting, null checks and join conditions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quote(name) for name in names]


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where all of the given columns are non-null."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in quote_identifiers(names))
    )


def build_join_condition(
    left: str, right: str, keys: Iterable[str], *, null_safe: bool = False
) -> str:
    """Build a SQL equi-join condition on the key columns of two aliased relations."""
    eq_op = "<=>" if null_safe else "="
    return " AND ".join(
        f"{left}.{key} {eq_op} {right}.{key}" for key in quote_identifiers(keys)
    )
