"""Skew-tolerant window functions for groups that are too large for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task. This module instead takes a
hash-based sample of the rows and uses it as boundaries that range-partition each group into
slices. A key with a third of the rows gets a third of the boundaries and a rare key gets none, so
every slice stays small regardless of skew. The window runs per slice, and the state carried over
from other slices (a count, a sum, one row) comes from a summary with one row per slice.

The sample only determines the boundaries and is drawn once, so results are exact and a retried
task computes the same slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lakeweir.functions.columns import quote, quote_identifiers, build_join_condition
from lakeweir.operators.bounded import inline_or_materialize

SLICE_ROWS = 50_000
MAX_SLICE_BOUNDARIES = 100_000

_GROUP = "_group"
_CUTS = "_cuts"
_POSITION = "_position"
_SLICE = "_slice"
_CARRY = "_carry"
_SIGN_BIT = -(1 << 63)


@dataclass(frozen=True)
class SlicedWindow:
    """A window over ordered groups split into slices. Chain methods, then call :meth:`result`.

    Ascending order puts nulls first and descending order is its exact reverse. All window
    functions in a chain share a single shuffle, introduced by the first one.
    """

    rows: DataFrame
    keys: Sequence[str]
    order_by: Sequence[str]
    is_sliced: bool
    is_shuffled: bool = False

    @classmethod
    def over(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        slice_rows: int = SLICE_ROWS,
    ) -> SlicedWindow:
        """Create a sliced window partitioned by ``keys``; without keys, all rows form one group.

        The input is counted here and scanned again later, so pass a plain scan or a materialized
        DataFrame. Input that fits in one slice is not split.
        """
        row_count = df.count()
        if row_count <= slice_rows:
            return cls(df, keys, order_by, is_sliced=False)
        sample_interval = max(slice_rows, 2 * row_count // MAX_SLICE_BOUNDARIES)
        max_boundaries = min(
            MAX_SLICE_BOUNDARIES, 2 * row_count // sample_interval + 10
        )
        sliced_df = _slice(df, keys, order_by, sample_interval, max_boundaries)
        return cls(sliced_df, keys, order_by, is_sliced=True)

    def row_number(self, name: str, *, descending: bool = False) -> SlicedWindow:
        """Add a 1-based ``bigint`` row number within each group."""
        local = F.row_number().over(self._within(descending)).cast("bigint")
        preceding_slices = self._across(descending).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self._add(
            name,
            local,
            count("*"),
            F.sum(_CARRY).over(preceding_slices),
            _null_safe_add,
        )

    def running_sum(
        self, name: str, value: Column, *, descending: bool = False
    ) -> SlicedWindow:
        """Add the running sum up to and including the current row."""
        return self._running(name, value, F.sum, _null_safe_add, descending)

    def running_max(
        self, name: str, value: Column, *, descending: bool = False
    ) -> SlicedWindow:
        """Add the running maximum up to and including the current row, ignoring nulls."""
        return self._running(name, value, F.max, greatest, descending)

    def running_min(
        self, name: str, value: Column, *, descending: bool = False
    ) -> SlicedWindow:
        """Add the running minimum up to and including the current row, ignoring nulls."""
        return self._running(name, value, F.min, least, descending)

    def lag(self, name: str, value: Column) -> SlicedWindow:
        """Add the previous row's value, or null for the first row of a group."""
        return self._neighbour(name, value, F.lag, max_by)

    def lead(self, name: str, value: Column) -> SlicedWindow:
        """Add the next row's value, or null for the last row of a group."""
        return self._neighbour(name, value, F.lead, min_by)

    def where(self, condition: Column) -> SlicedWindow:
        """Filter the rows passed to subsequent window functions and to the result."""
        return replace(self, rows=self.rows.where(condition))

    def result(self) -> DataFrame:
        """Return the DataFrame with the added window columns."""
        return self.rows.drop(_GROUP, _SLICE)

    def _running(
        self,
        name: str,
        value: Column,
        agg_fn: Callable,
        combine_fn: Callable,
        descending: bool,
    ) -> SlicedWindow:
        running_window = self._within(descending).rowsBetween(
            Window.unboundedPreceding, 0
        )
        preceding_slices = self._across(descending).rowsBetween(
            Window.unboundedPreceding, -1
        )
        local = agg_fn(value).over(running_window)
        return self._add(
            name,
            local,
            agg_fn(value),
            agg_fn(_CARRY).over(preceding_slices),
            combine_fn,
        )

    def _neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_fn: Callable
    ) -> SlicedWindow:
        # The struct distinguishes "no adjacent row in this slice" from an adjacent null value.
        wrapped_value = struct(value.alias("value"))
        local = offset_fn(wrapped_value).over(self._within(False))
        summary = boundary_fn(wrapped_value, struct(*quote_identifiers(self.order_by)))
        window = self._add(
            name, local, summary, offset_fn(_CARRY).over(self._across(False)), coalesce
        )
        return replace(self, rows=window.rows.withColumn(name, col(name)["value"]))

    def _add(
        self,
        name: str,
        local: Column,
        summary: Column,
        carry: Column,
        combine_fn: Callable,
    ) -> SlicedWindow:
        """Add ``combine_fn(local, carry)``, where ``carry`` is a window over slice summaries."""
        if not self.is_sliced:
            return replace(self, rows=self.rows.withColumn(name, local))
        # Only groups with a boundary are aggregated, giving at most 2 * MAX_SLICE_BOUNDARIES rows.
        carry_df = (
            self.rows.where(isnotnull(_GROUP))
            .groupBy(_SLICE, _GROUP)
            .agg(summary.alias(_CARRY))
            .select(_SLICE, carry.alias(_CARRY))
        )
        partitioned_df = (
            self.rows if self.is_shuffled else self.rows.repartition(_SLICE)
        )
        joined_df = partitioned_df.withColumn(name, local).join(
            carry_df, _SLICE, "left"
        )
        combined_df = joined_df.withColumn(name, combine_fn(col(name), col(_CARRY)))
        return replace(self, rows=combined_df.drop(_CARRY), is_shuffled=True)

    def _within(self, descending: bool) -> WindowSpec:
        partition_by = [_SLICE, _GROUP, *self.keys] if self.is_sliced else self.keys
        direction = desc if descending else asc
        return Window.partitionBy(*quote_identifiers(partition_by)).orderBy(
            *map(direction, quote_identifiers(self.order_by))
        )

    def _across(self, descending: bool) -> WindowSpec:
        return Window.partitionBy(_GROUP).orderBy(
            desc(_SLICE) if descending else asc(_SLICE)
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample_interval: int,
    max_boundaries: int,
) -> DataFrame:
    """Add each row's slice ID and, for groups with boundaries, the ID of the group's first slice.

    Slices of groups with boundaries are numbered sequentially from 0. Other groups are not split
    and use a negative hash of their key as the slice ID, which several groups may share.
    """
    sort_key = (
        struct(*quote_identifiers(order_by))
        if len(order_by) > 1
        else col(quote(order_by[0]))
    )
    sample_columns = quote_identifiers([*keys, *order_by])
    # Hash twice to avoid sampling patterns on consecutive numbers.
    sample_hash = xxhash64(xxhash64(*sample_columns))
    candidates_df = df.select(*sample_columns).where(
        pmod(sample_hash, lit(sample_interval)) == 0
    )
    sample_df = inline_or_materialize(
        candidates_df.orderBy(sample_hash, *sample_columns).limit(max_boundaries),
        max_boundaries,
    )
    keyed_df, keyed_sample_df = (
        frame.withColumn(_POSITION, sort_key) for frame in (df, sample_df)
    )
    df = _with_slice_boundaries(keyed_df, keyed_sample_df, keys)

    # Unroll the binary search so it stays in generated code and never copies the boundary array.
    df = df.withColumn(_SLICE, lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = f"{_SLICE} + {1 << bit}"
        boundary_reached = f"get({_CUTS}, {candidate_slice} - 1) <= {_POSITION}"
        df = df.withColumn(
            _SLICE, expr(f"if({boundary_reached}, {candidate_slice}, {_SLICE})")
        )

    unsplit_slice_id = xxhash64(lit(0), *quote_identifiers(keys)).bitwiseOR(_SIGN_BIT)
    slice_id = coalesce(col(_GROUP) + col(_SLICE), unsplit_slice_id)
    # Spark traces a join key back through projections, which would triple the size of the search
    # expression at each step. A generator (explode) acts as an optimizer barrier.
    return df.withColumn(_SLICE, explode(array(slice_id))).drop(_CUTS, _POSITION)


def _with_slice_boundaries(
    df: DataFrame, sample_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the group's sorted slice boundaries and first slice ID to each row."""
    boundaries = sort_array(collect_set(_POSITION)).alias(_CUTS)
    if not keys:
        return df.withColumns(
            {_CUTS: sample_df.agg(boundaries).scalar(), _GROUP: lit(0)}
        )
    # The sample has at most MAX_SLICE_BOUNDARIES rows, regardless of input size.
    slice_count = size(_CUTS) + 1
    first_slice_id = F.sum(slice_count).over(Window.orderBy("_key")) - slice_count
    groups_df = sample_df.groupBy(struct(*quote_identifiers(keys)).alias("_key")).agg(
        boundaries
    )
    join_condition = expr(build_join_condition("rows", "_key", keys, null_safe=True))
    boundaries_df = broadcast(groups_df.withColumn(_GROUP, first_slice_id))
    return df.alias("rows").join(boundaries_df, join_condition, "left").drop("_key")
