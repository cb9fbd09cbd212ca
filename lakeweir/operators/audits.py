"""Key audits that find where a change feed or table would make merges ambiguous or incorrect.

All audits are aggregations, so Spark partially aggregates hot keys before the shuffle. Full rows
are compared only within groups already flagged by a count over the key columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    row_number,
    struct,
    unix_date,
    when,
)

from lakeweir.functions.columns import (
    all_not_null,
    quote,
    quote_identifiers,
    build_join_condition,
)
from lakeweir.operators.latest import latest_per_key
from lakeweir.workspace import materialize

_ROW_COUNT_COLUMN = "_rows"


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null (``null_key``) or occur more than once.

    A ``repeated`` key has identical rows; a ``conflicting`` key has multiple ``variants``.
    """
    value_columns = [name for name in df.columns if name not in keys]
    invalid_keys = _count_rows(df, keys).where(
        ~all_not_null(keys) | (col(_ROW_COUNT_COLUMN) > 1)
    )
    finding = (
        when(~all_not_null(keys), "null_key")
        .when(col("variants") > 1, "conflicting")
        .otherwise("repeated")
    )
    counts = _count_variants(
        df, invalid_keys.select(*quote_identifiers(keys)), value_columns
    )
    return counts.select(
        *quote_identifiers(keys), finding.alias("finding"), "row_count", "variants"
    )


def find_tied_changes(
    changes: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the keys whose latest change timestamp is shared by records with different values."""
    latest = latest_per_key(
        _count_rows(changes, [*keys, time_column]), keys, [time_column]
    )
    ties = _count_variants(
        changes,
        latest.where(col(_ROW_COUNT_COLUMN) > 1).drop(_ROW_COUNT_COLUMN),
        value_columns,
    )
    return ties.where("variants > 1").withColumnRenamed("row_count", "tied_records")


def find_stale_overwrites(
    changes: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return the keys that daily merges leave stale because their last run had only older changes.

    Each change must include the ``run_date`` on which it is loaded.
    """
    changed_at = col(quote(time_column)).alias("at")
    run_date = col("run_date")
    return (
        changes.where(all_not_null(keys))
        .groupBy(*quote_identifiers(keys))
        .agg(
            F.max(struct(run_date, changed_at)).alias("kept"),
            F.max(struct(changed_at, -unix_date(run_date), run_date)).alias("newest"),
        )
        .where("newest.at IS NOT NULL AND (kept.at IS NULL OR kept.at < newest.at)")
        .selectExpr(
            *quote_identifiers(keys),
            "kept.run_date AS last_run_date",
            "kept.at AS kept_timestamp",
            "newest.at AS newest_timestamp",
            "newest.run_date AS newest_run_date",
        )
    )


def daily_merge_metrics(
    changes: DataFrame, schedule: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the read, matched and inserted counts of each daily upsert without running it.

    ``schedule`` maps each ``file_id`` to its ``run_date``. A key is inserted by the first run that
    contains it, unless it is already in the target. A key with a null is inserted by every such run.
    """
    run_date = col("run_date")
    # Treat existing target rows as a run with a null date, which sorts first.
    scheduled_keys = changes.join(schedule, "file_id").select(
        *quote_identifiers(keys), run_date
    )
    key_occurrences = scheduled_keys.unionByName(
        target.select(*quote_identifiers(keys)), allowMissingColumns=True
    )
    # Both windows are small: after grouping, each key and the result have at most one row per day.
    is_first = (
        row_number().over(
            Window.partitionBy(*quote_identifiers(keys)).orderBy(run_date)
        )
        == 1
    )
    added_rows = when(run_date.isNull(), col("records")).otherwise(col("inserted_rows"))
    non_empty_files = changes.select("file_id").distinct().join(schedule, "file_id")
    file_counts = non_empty_files.groupBy(run_date).agg(count("*").alias("files"))
    metric_columns = [
        "files",
        "records",
        "batch_keys",
        "matched_keys",
        "inserted_rows",
        "target_rows",
    ]
    return (
        key_occurrences.groupBy(*quote_identifiers(keys), run_date)
        .count()
        .withColumn("is_new", is_first | ~all_not_null(keys))
        .groupBy(run_date)
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("batch_keys"),
            count_if(~col("is_new")).alias("matched_keys"),
            count_if("is_new").alias("inserted_rows"),
        )
        .withColumn("target_rows", F.sum(added_rows).over(Window.orderBy(run_date)))
        .join(file_counts, "run_date")
        .select(run_date, *metric_columns)
    )


def _count_rows(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*quote_identifiers(group_columns)).agg(
        count("*").alias(_ROW_COUNT_COLUMN)
    )


def _count_variants(
    df: DataFrame, groups: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Count the rows and distinct value combinations of each group in ``groups``."""
    group_columns = groups.columns
    join_condition = expr(
        build_join_condition("rows", "groups", group_columns, null_safe=True)
    )
    matched_rows = df.alias("rows").join(
        materialize(groups).alias("groups"), join_condition, "semi"
    )
    return (
        _count_rows(matched_rows, [*group_columns, *value_columns])
        .groupBy(*quote_identifiers(group_columns))
        .agg(F.sum(_ROW_COUNT_COLUMN).alias("row_count"), count("*").alias("variants"))
    )
