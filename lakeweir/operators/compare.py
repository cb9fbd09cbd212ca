"""Compare a batch with its target to preview upserts, reconcile data and report merge metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from lakeweir.functions.columns import all_not_null, quote, quote_identifiers
from lakeweir.operators.merge import DELETE, Merge
from lakeweir.operators.outcomes import AFTER, BEFORE, BoundMerge, outcome_struct
from lakeweir.schemas.conform import select_columns

_CHANGE_COUNTS = ("inserted", "updated", "deleted", "moved_out", "moved_in")


def preview_upsert(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the action an upsert would take for each source row. Source keys must be unique.

    ``merge_action`` is ``insert``, ``update`` or ``unchanged``. ``changed_columns`` lists the
    columns that would change in at least one of the ``matched_rows``.
    """
    is_matched = col("target_rows") > 0
    action = when(~is_matched, "insert").when(col("differing") == "", "unchanged")
    return _compare_by_key(source, target, keys, "left").select(
        *quote_identifiers(keys),
        action.otherwise("update").alias("merge_action"),
        col("target_rows").alias("matched_rows"),
        when(is_matched, col("differing")).alias("changed_columns"),
    )


def reconcile(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are ``missing`` (source only), ``surplus`` (target only) or ``different``.

    The source must have unique keys. Rows with a null in their key are ignored on both sides.
    """
    finding = (
        when(col("in_source").isNull(), "surplus")
        .when(col("target_rows") == 0, "missing")
        .when(col("differing") != "", "different")
    )
    comparison_df = _compare_by_key(
        source.where(all_not_null(keys)), target, keys, "full"
    )
    findings_df = comparison_df.select(
        *quote_identifiers(keys), finding.alias("finding"), "target_rows"
    )
    return findings_df.where("finding IS NOT NULL")


def merge_effects(
    before_df: DataFrame,
    after_df: DataFrame,
    source: DataFrame,
    rule: Merge,
    partition_by: Sequence[str],
) -> DataFrame:
    """Count a merge's row changes per partition, given the table before and after the merge.

    An updated row that changed partition counts as ``moved_out`` of one and ``moved_in`` to the
    other, not as ``updated``. The source is read more than once, so pass a staged DataFrame.
    """
    merge = BoundMerge(rule, source, before_df.schema)
    old_partition = outcome_struct(BEFORE, partition_by)
    new_partition = outcome_struct(AFTER, partition_by)

    def build_event(partition: Column, event_type: str) -> Column:
        return struct(partition.alias("place"), lit(event_type).alias("event"))

    def label_rows(df: DataFrame, event_type: str) -> DataFrame:
        return df.select(
            *quote_identifiers(partition_by), lit(event_type).alias("event")
        )

    change_events = (
        when(col("action") == DELETE, array(build_event(old_partition, "deleted")))
        .when(
            old_partition.eqNullSafe(new_partition),
            array(build_event(old_partition, "updated")),
        )
        .otherwise(
            array(
                build_event(old_partition, "moved_out"),
                build_event(new_partition, "moved_in"),
            )
        )
    )
    event_dfs = [
        merge.changes(before_df)
        .select(inline(change_events))
        .select("place.*", "event"),
        label_rows(merge.inserts(before_df), "inserted"),
        label_rows(before_df, "rows_before"),
        label_rows(after_df, "rows_after"),
    ]
    metric_names = ["rows_before", *_CHANGE_COUNTS, "rows_after"]
    return (
        reduce(DataFrame.unionByName, event_dfs)
        .groupBy(*quote_identifiers(partition_by))
        .agg(*[count_if(col("event") == name).alias(name) for name in metric_names])
        .withColumn("rewritten", greatest(*_CHANGE_COUNTS) > 0)
    )


def _compare_by_key(
    source: DataFrame, target: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join each source row to a per-key summary of the target and list the columns that differ.

    All rows for a key equal a value if and only if their min and max do and their nullness matches.
    The summary is partially aggregated before the shuffle, so duplicate target keys cause no skew.
    """
    value_columns = [name for name in target.columns if name not in keys]
    agg_exprs = [count("*").alias("target_rows")]
    diff_exprs = []
    for i, name in enumerate(value_columns):
        value = col(quote(name))
        min_col, max_col, no_nulls_col = (
            f"_{stat}{i}" for stat in ("least", "greatest", "filled")
        )
        agg_exprs += [
            F.min(value).alias(min_col),
            F.max(value).alias(max_col),
            bool_and(value.isNotNull()).alias(no_nulls_col),
        ]
        is_equal = value.eqNullSafe(col(min_col)) & value.eqNullSafe(col(max_col))
        diff_exprs.append(
            when(~is_equal | (value.isNotNull() & ~col(no_nulls_col)), name)
        )
    summary_df = (
        target.where(all_not_null(keys))
        .groupBy(*quote_identifiers(keys))
        .agg(*agg_exprs)
    )
    return (
        select_columns(source, target.schema)
        .withColumn("in_source", lit(True))
        .join(summary_df, list(keys), how)
        .withColumn("differing", concat_ws(",", *diff_exprs))
        .fillna(0, ["target_rows"])
    )
