"""Deduplicate and rank change records per key, from newest to oldest.

``order_by`` lists the change timestamp followed by tie-breaker columns. Greater values are
newer and null is oldest. Null key values group together like any other value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from lakeweir.functions.columns import quote_identifiers
from lakeweir.operators.windows import SlicedWindow


def latest_per_key(
    changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, with all its columns.

    Spark plans ``row_number = 1`` as a window group limit on both sides of the shuffle. Each task
    shuffles one row per key, so hot keys cause no skew.
    """
    window = Window.partitionBy(*quote_identifiers(keys)).orderBy(
        *map(desc, quote_identifiers(order_by))
    )
    ranked_df = changes.withColumn("_recency", row_number().over(window))
    return ranked_df.where("_recency = 1").drop("_recency")


def rank_per_key(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "row_num",
) -> DataFrame:
    """Add a row number per key, where 1 is the record that :func:`latest_per_key` returns."""
    return (
        SlicedWindow.over(changes, keys, order_by)
        .row_number(output_col, descending=True)
        .result()
    )
