"""Apply a job's SQL transform to a batch."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from lakeweir.functions.columns import quote

# The view name that a transform query uses to reference the batch.
BATCH_VIEW = "temp_view"

_TRAILING_SEMICOLON = re.compile(r";(?:[\s;]|--[^\n']*+)*+\Z")


def apply_transform(
    batch: DataFrame,
    query: str | None,
    *,
    view: str = BATCH_VIEW,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Apply a SQL query that reads the batch as ``view``. An empty query is a no-op.

    The query can also read the session's catalog and the DataFrames in ``tables``. The names are
    bound as CTEs scoped to the statement, so jobs that share a session stay isolated.
    """
    if not query or not query.strip():
        return batch
    with ExitStack() as stack:
        ctes = ", ".join(
            f"{quote(name)} AS (SELECT * FROM {stack.enter_context(private_view(df))})"
            for name, df in {**(tables or {}), view: batch}.items()
        )
        body = _TRAILING_SEMICOLON.sub("", query)
        return batch.sparkSession.sql(f"WITH {ctes} (\n{body}\n)")


@contextmanager
def private_view(rows: DataFrame) -> Iterator[str]:
    """Create a uniquely named temp view. DataFrames built from it stay usable after it is dropped."""
    view_name = f"batch_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan; the no-op filter keeps the caller's DataFrame cached.
    rows.where("true").createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)
