"""Build a type 2 slowly changing dimension (SCD2): each key's versions and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from lakeweir.functions.columns import quote, quote_identifiers
from lakeweir.operators.windows import SLICE_ROWS, SlicedWindow


def build_scd2_history(
    changes: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
    is_delete: Column,
    *,
    slice_rows: int | None = SLICE_ROWS,
) -> DataFrame:
    """Convert changes, unique per key and timestamp, to rows with ``valid_from`` and ``valid_to``.

    A change that repeats the previous values does not create a version. A delete closes the
    current version without opening a new one. The input is scanned more than once, so pass a plain
    scan or a materialized DataFrame.

    :param slice_rows: Target rows per slice. Pass None if every key's changes fit in one task,
        in which case the input is read only once.
    """
    changed_at = col(quote(time_column))
    state = when(~is_delete.eqNullSafe(True), struct(*quote_identifiers(value_columns)))
    if slice_rows is None:
        window = SlicedWindow(changes, keys, [time_column], is_sliced=False)
    else:
        window = SlicedWindow.over(changes, keys, [time_column], slice_rows=slice_rows)
    return (
        window.lag("_previous", state)
        .where(~state.eqNullSafe(col("_previous")))
        .lead("valid_to", changed_at)
        .result()
        .where(state.isNotNull())
        .select(
            *quote_identifiers(keys),
            changed_at.alias("valid_from"),
            "valid_to",
            *quote_identifiers(value_columns),
        )
    )
