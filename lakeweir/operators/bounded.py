"""Optimizations for metadata that is usually small, such as file listings and snapshot IDs.

Each helper checks the row count first and falls back to a distributed plan above the limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array_contains, col, collect_set, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeweir.functions.columns import quote
from lakeweir.workspace import materialize

MAX_COLLECT_ROWS = 10_000


def collect_if_small(df: DataFrame, limit: int = MAX_COLLECT_ROWS) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def inline_or_materialize(df: DataFrame, limit: int = MAX_COLLECT_ROWS) -> DataFrame:
    """Evaluate a DataFrame for reuse: inline it as literals if small, else write it to a table.

    A large DataFrame is computed twice, so materialize expensive ones directly.
    """
    arrow_table = df.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        return materialize(df)
    if arrow_table.num_rows == 0:
        return create_empty_df(df.sparkSession, df.schema)
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def is_in_ids(column: str, ids_df: DataFrame, limit: int = MAX_COLLECT_ROWS) -> Column:
    """Build a predicate testing if ``column`` is in ``ids_df``, one column of non-null integers.

    A small ID set becomes an ``IN`` list, which enables partition and row group pruning. A larger
    one becomes a subquery, which Spark runs as a join. Spark only handles skew in that join when
    the predicate is a required filter condition; otherwise use :func:`add_membership_flags`.
    """
    id_rows = collect_if_small(ids_df, limit)
    return (
        col(quote(column)).isin(ids_df)
        if id_rows is None
        else _in_list(column, id_rows)
    )


def add_membership_flags(
    df: DataFrame,
    column: str,
    id_dfs: Mapping[str, DataFrame],
    limit: int = MAX_COLLECT_ROWS,
) -> DataFrame:
    """Add a boolean column per entry in ``id_dfs``, true where ``column`` is in that ID set.

    Null values are flagged false. Small ID sets become ``IN`` lists. If any set exceeds ``limit``,
    a single left join is used instead, for which Spark can split skewed partitions.
    """
    id_rows = {name: collect_if_small(ids_df, limit) for name, ids_df in id_dfs.items()}
    if None in id_rows.values():
        labeled_dfs = [
            ids_df.toDF("_id").withColumn("_name", lit(name))
            for name, ids_df in id_dfs.items()
        ]
        by_id = reduce(DataFrame.union, labeled_dfs).groupBy("_id")
        # Materialize the aggregate: skew join handling needs a shuffle directly under both sides.
        lookup_df = materialize(by_id.agg(collect_set("_name").alias("_names")))
        df = df.join(lookup_df, col(quote(column)) == lookup_df["_id"], "left")
        flags = {
            name: array_contains(lookup_df["_names"], name).eqNullSafe(True)
            for name in id_dfs
        }
        return df.withColumns(flags).drop(lookup_df["_id"], lookup_df["_names"])
    return df.withColumns(
        {name: _in_list(column, id_rows[name]).eqNullSafe(True) for name in id_dfs}
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame of literals with size statistics that Spark can use to plan joins."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    nulls = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*nulls).limit(0)


def _in_list(column: str, id_rows: Sequence[Row]) -> Column:
    ids_sql = ", ".join(f"{row[0]}L" for row in id_rows)
    return expr(f"{quote(column)} IN ({ids_sql})") if id_rows else lit(False)
