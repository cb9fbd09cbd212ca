"""Prefilter a large table by a batch's keys using a Bloom filter, without shuffling the table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DatetimeType,
    IntegralType,
    NumericType,
    StringType,
)

from lakeweir.functions.columns import quote

_MIN_BLOCKS, _MAX_BLOCKS = 2**13, 2**20
_KEYS_PER_BLOCK = 38
_WORDS_PER_BLOCK = 6


class KeyFilter:
    """A blocked Bloom filter over a set of keys, stored as non-zero blocks of six 64-bit words.

    It uses one block per 38 keys, clamped to between 2 ** 13 and 2 ** 20 blocks so it can always
    be broadcast. There are no false negatives, and nulls are treated as values. The false positive
    rate is near zero for a small batch, about 1% for up to 40 million keys, and rises beyond that.
    The keys are counted unless ``expected`` gives their count, so pass a scan or a staged
    DataFrame.

    Columns whose equal values may hash differently are excluded. If none remain, all rows pass.
    """

    def __init__(self, keys: DataFrame, expected: int | None = None):
        self.columns = [
            field.name
            for field in keys.schema
            if _supports_exact_hashing(field.dataType)
        ]
        self._keys = keys
        self._expected = expected

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match one of the keys."""
        return self._join(df, "semi") if self.columns else df

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which cannot match any of the keys."""
        return self._join(df, "anti") if self.columns else df.limit(0)

    @cached_property
    def key_count(self) -> int:
        """The number of keys that the filter is sized for."""
        return self._keys.count() if self._expected is None else self._expected

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        block_sql, masks = self._slot(self._keys)
        words = [expr(f"bit_or({mask}) AS _word{i}") for i, mask in enumerate(masks)]
        blocks_df = self._keys.groupBy(expr(block_sql).alias("_block")).agg(*words)
        block_sql, masks = self._slot(df)
        all_bits_set = " AND ".join(
            f"(_word{i} & {mask}) != 0" for i, mask in enumerate(masks)
        )
        return df.join(
            broadcast(blocks_df), expr(f"{block_sql} = _block AND {all_bits_set}"), how
        )

    def _slot(self, df: DataFrame) -> tuple[str, list[str]]:
        """Build SQL for a key's block index and per-word bit masks. Integers hash as bigint."""
        fields = df.select(*map(quote, self.columns)).schema
        key_exprs = [
            (
                f"bigint({quote(f.name)})"
                if isinstance(f.dataType, IntegralType)
                else quote(f.name)
            )
            for f in fields
        ]
        hash_sql = f"xxhash64({', '.join(key_exprs)})"
        masks = [
            f"shiftleft(1L, int(({hash_sql} >> {6 * i}) & 63))"
            for i in range(_WORDS_PER_BLOCK)
        ]
        num_blocks = min(
            max(self.key_count // _KEYS_PER_BLOCK, _MIN_BLOCKS), _MAX_BLOCKS
        )
        return f"({hash_sql} >>> {6 * _WORDS_PER_BLOCK}) % {num_blocks}", masks


def _supports_exact_hashing(data_type: DataType) -> bool:
    supported_types = (NumericType, BooleanType, BinaryType, DatetimeType)
    return isinstance(data_type, supported_types) or data_type == StringType()
