"""Global prefix sums that avoid a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from lakeweir.llm.frames import array_literal, search_sorted, unique_column_name

_KEYS_SAMPLED_PER_PARTITION = 32


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], weights: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum column named after each weight, and also return the grand totals.

    ``order_by`` takes integer expressions; nulls sort first. Rows are range-partitioned, targeting
    ``spark.sql.shuffle.partitions`` partitions. One aggregation computes the partition totals,
    whose cumulative sum is the offset for a window sum within each partition. The range bounds are
    literals, so a retried task sees the same rows. They are sampled but do not affect the result.

    Rows that tie on ``order_by`` share a partition and are ordered by weight. Null weights count as
    zero. ``df`` is evaluated several times and must be deterministic.
    """
    sort_key = array(*(column.cast("bigint") for column in order_by))
    bounds = _sample_range_bounds(df.select(sort_key))
    partition_col = unique_column_name(df, "range_partition")
    partitioned = df.withColumn(
        partition_col, search_sorted(bounds, sort_key, "array<bigint>")
    )
    weight_exprs = [
        coalesce(weight.cast("bigint"), lit(0)) for weight in weights.values()
    ]
    per_partition = partitioned.groupBy(partition_col).agg(*map(F.sum, weight_exprs))
    totals = {row[0]: row[1:] for row in per_partition.collect()}

    window = Window.partitionBy(partition_col).orderBy(*order_by, *weight_exprs)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix_sums, grand_totals = {}, {}
    for i, (name, weight) in enumerate(zip(weights, weight_exprs)):
        partition_sums = [
            totals[n][i] if n in totals else 0 for n in range(len(bounds) + 1)
        ]
        offsets = array_literal(list(accumulate(partition_sums, initial=0)))
        prefix_sums[name] = (
            offsets[col(partition_col)] + F.sum(weight).over(window) - weight
        )
        grand_totals[name] = sum(partition_sums)
    return partitioned.withColumns(prefix_sums).drop(partition_col), grand_totals


def _sample_range_bounds(keys: DataFrame) -> list[list[int | None]]:
    n_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(
        1.0, n_partitions * _KEYS_SAMPLED_PER_PARTITION / max(keys.count(), 1)
    )
    sample = [row[0] for row in keys.sample(fraction, seed=0).collect()]
    sample.sort(key=lambda key: [(part is not None, part or 0) for part in key])
    return sample[_KEYS_SAMPLED_PER_PARTITION::_KEYS_SAMPLED_PER_PARTITION]
