"""Contiguous, size-balanced sharding based on global prefix sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, shiftright

from lakeweir.llm.frames import array_literal, search_sorted, unique_column_name
from lakeweir.llm.prefix_sums import with_prefix_sums

RECORD_HEADER_BYTES = 8


def record_size(text: Column | str) -> Column:
    """Return a document's record size in bytes: its UTF-8 length (0 if null) plus the header."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + RECORD_HEADER_BYTES


def assign_shards(
    df: DataFrame, shards: int, size: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (row index within the shard) columns.

    Rows are ordered by the integer expressions in ``order_by`` and split at evenly spaced byte
    offsets. Each row goes to the shard containing its midpoint, so every shard is a contiguous
    range whose size is within one row's size of the mean. No task sorts or ranks an entire shard.

    Nulls sort first and a null size counts as zero. Tied or duplicate rows each get their own slot.
    Shards may be empty if there are too few rows or a single row spans them, and empty input gives
    an empty result. Existing ``shard`` and ``slot`` columns are replaced; all others are preserved.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    size_col, offset_col, rank_col = (
        unique_column_name(df, name) for name in ("own_bytes", "bytes_before", "rank")
    )
    weights = {offset_col: col(size_col), rank_col: lit(1)}
    with_sizes = df.withColumn(size_col, coalesce(size.cast("bigint"), lit(0)))
    with_offsets, totals = with_prefix_sums(with_sizes, order_by, weights)

    boundaries = [totals[offset_col] * shard // shards for shard in range(1, shards)]
    midpoint = col(offset_col) + shiftright(size_col, 1)
    sharded = with_offsets.withColumn("shard", search_sorted(boundaries, midpoint))
    min_ranks = dict(sharded.groupBy("shard").agg(F.min(rank_col)).collect())
    min_rank = array_literal([min_ranks.get(shard) for shard in range(shards)])[
        col("shard")
    ]
    return sharded.withColumn("slot", col(rank_col) - min_rank).drop(
        size_col, offset_col, rank_col
    )
