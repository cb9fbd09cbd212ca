"""Profile a change feed with fixed-memory sketches, without shuffling its records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from lakeweir.functions.columns import all_not_null, quote_identifiers
from lakeweir.operators.bounded import is_in_ids

# 2 ** 14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000


def estimate_distinct_keys(
    changes: DataFrame, keys: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Return ``records`` and ``approx_keys`` per partition, plus a total row flagged ``is_total``.

    Records with a null key column are excluded. The total uses the union of the partitions'
    HyperLogLog sketches, so a key that appears in several partitions is counted once.
    """
    sketch = hll_sketch_agg(xxhash64(*quote_identifiers(keys)), HLL_PRECISION)
    partition_stats = (
        changes.where(all_not_null(keys))
        .groupBy(*quote_identifiers(group_by))
        .agg(count("*").alias("records"), sketch.alias("sketch"))
    )
    total_stats = partition_stats.agg(
        coalesce(F.sum("records"), lit(0)).alias("records"),
        hll_union_agg("sketch").alias("sketch"),
        lit(True).alias("is_total"),
    )
    return (
        partition_stats.withColumn("is_total", lit(False))
        .unionByName(total_stats, allowMissingColumns=True)
        .withColumn("approx_keys", hll_sketch_estimate("sketch"))
        .select("is_total", *quote_identifiers(group_by), "records", "approx_keys")
    )


def estimate_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value: Column,
    name: str,
    percents: Sequence[int],
) -> DataFrame:
    """Return the count, approximate percentiles and exact maximum of non-null values per group."""
    fractions = [percent / 100 for percent in percents]
    percentiles = percentile_approx(value, fractions, PERCENTILE_ACCURACY)
    return (
        df.where(value.isNotNull())
        .groupBy(*quote_identifiers(group_by))
        .agg(
            count("*").alias("records"),
            *[
                percentiles[i].alias(f"p{percent}_{name}")
                for i, percent in enumerate(percents)
            ],
            F.max(value).alias(f"max_{name}"),
        )
    )


def find_hot_keys(
    changes: DataFrame, keys: Sequence[str], one_in: int = 1_000
) -> DataFrame:
    """Return the keys, including null keys, that account for at least ``1 / one_in`` of records.

    A frequent-items sketch yields at most ``2 * one_in`` candidates with no false negatives. A
    second pass counts only those candidates, so the long tail of rare keys is never shuffled.
    """
    total_records = changes.count()
    hashed_df = changes.select(
        *quote_identifiers(keys), xxhash64(*quote_identifiers(keys)).alias("key_hash")
    )
    candidates_df = hashed_df.stat.freqItems(["key_hash"], support=0.5 / one_in)
    return (
        hashed_df.where(
            is_in_ids("key_hash", candidates_df.select(explode(candidates_df[0])))
        )
        .groupBy(*quote_identifiers(keys))
        .agg(count("*").alias("approx_records"))
        .where(col("approx_records") * one_in >= total_records)
        .withColumn("total_records", lit(total_records).cast("bigint"))
    )
