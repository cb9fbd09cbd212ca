"""Length-bucketed training batches that minimise padding for a given number of buckets."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from lakeweir.llm.arrays import TOKEN, lengths_to_offsets
from lakeweir.llm.byte_bpe import ByteBpe
from lakeweir.llm.frames import array_literal, search_sorted
from lakeweir.llm.prefix_sums import with_prefix_sums
from lakeweir.workspace import materialize


def pack_documents(docs: DataFrame, tokenizer: ByteBpe, **settings: int) -> DataFrame:
    """Count the tokens in each document's full text and assign batches with :func:`plan_batches`.

    Counts include the end-of-text token, so null or empty text yields a one-token sequence.
    """
    lengths = docs.select("doc_id", tokenizer.length("text").alias("n_tokens"))
    return plan_batches(lengths, **settings)


def plan_batches(
    lengths: DataFrame,
    *,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign documents (``doc_id``, ``n_tokens``) to batches, returning one row per sequence.

    Documents longer than ``max_length`` are split into several sequences without dropping tokens.
    A sequence covers ``n_tokens`` tokens of ``doc_id``, starting at ``token_start``. It goes in the
    first ``bucket`` whose ``padded_length`` fits it; bucket boundaries are optimised over the
    sequence length histogram. ``slot`` is the sequence's row index in its ``batch``. Each batch
    holds as many padded sequences from one bucket as fit in ``token_budget``, though the last
    batch of a bucket may be partial.

    Sequences are assigned in a deterministic pseudo-random order. Null ids and duplicate rows are
    treated like any other row. Rows with null or non-positive ``n_tokens`` are skipped, and empty
    input gives an empty result. Other columns are ignored.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError("need a bucket, and a max_length from 1 up to token_budget")
    sequences = materialize(_split_into_sequences(lengths, max_length))
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_bucket_boundaries(histogram, buckets)

    bucket_sizes = [0] * len(boundaries)
    for length, count in histogram.items():
        bucket_sizes[bisect_left(boundaries, length)] += count
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    batch_counts = [
        -(-size // batch_size) for size, batch_size in zip(bucket_sizes, batch_sizes)
    ]

    def lookup_by_bucket(values) -> Column:
        return array_literal(list(values))[col("bucket")]

    bucketed = sequences.withColumn(
        "bucket", search_sorted(boundaries, col("n_tokens") - 1)
    )
    order_by = [
        col("bucket"),
        xxhash64("doc_id", "token_start", "n_tokens"),
        col("copy"),
    ]
    ranked, _ = with_prefix_sums(bucketed, order_by, {"rank": lit(1)})
    rank_in_bucket = col("rank") - lookup_by_bucket(accumulate(bucket_sizes, initial=0))
    batch_in_bucket = call_function(
        "div", rank_in_bucket, lookup_by_bucket(batch_sizes)
    )
    return ranked.select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        (lookup_by_bucket(accumulate(batch_counts, initial=0)) + batch_in_bucket).alias(
            "batch"
        ),
        (rank_in_bucket % lookup_by_bucket(batch_sizes)).alias("slot"),
    )


def build_padded_batches(
    plan: DataFrame, tokens: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Build the padded token batches described by ``plan``.

    Returns ``batch``, ``padded_length``, and the arrays ``lengths`` and ``ids`` ordered by slot.

    ``tokens`` needs one (``doc_id``, ``ids``) row per document in the plan, with ``ids`` from
    :meth:`~lakeweir.llm.byte_bpe.ByteBpe.ids`. Document ids must be unique and non-null.
    """
    token_bytes = TOKEN.itemsize
    token_ids = substring(
        "ids", col("token_start") * token_bytes + 1, col("n_tokens") * token_bytes
    )
    pad_token = lit(np.array(pad_id, TOKEN).tobytes())
    padded = rpad(
        token_ids, (col("padded_length") * token_bytes).cast("int"), pad_token
    )
    sequence = struct("slot", "n_tokens", padded.alias("ids"))
    grouped = plan.join(tokens.select("doc_id", "ids"), "doc_id").groupBy(
        "batch", "padded_length"
    )
    batches = grouped.agg(sort_array(collect_list(sequence)).alias("rows"))
    lengths = col("rows.n_tokens").alias("lengths")
    return batches.select("batch", "padded_length", lengths, "rows.ids")


def optimal_bucket_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending padded lengths that minimise total padding."""
    lengths = sorted(histogram)
    cum_counts = lengths_to_offsets([histogram[length] for length in lengths])
    buckets = min(buckets, len(lengths))
    # min_cost[k, n]: minimum tokens, including padding, to fit the n shortest lengths in k buckets.
    min_cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    backpointers = np.zeros_like(min_cost)
    for n, boundary in enumerate(lengths, 1):
        costs = min_cost[:-1, :n] + boundary * (cum_counts[n] - cum_counts[:n])
        min_cost[1:, n], backpointers[1:, n] = costs.min(axis=1), costs.argmin(axis=1)

    boundaries, n = [], len(lengths)
    for k in range(buckets, 0, -1):
        boundaries.append(lengths[n - 1])
        n = backpointers[k, n]
    return boundaries[::-1]


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    """Split documents into sequences of at most ``max_length`` tokens.

    ``copy`` is a tiebreaker that lets any number of duplicate rows be ranked in parallel.
    """
    total = col("n_tokens").cast("bigint")
    starts = explode(F.sequence(lit(0), total - 1, lit(max_length).cast("bigint")))
    sequences = lengths.where(total > 0).select(
        "doc_id", "n_tokens", starts.alias("token_start")
    )
    length = least(total - col("token_start"), lit(max_length))
    return sequences.withColumns(
        {"n_tokens": length, "copy": monotonically_increasing_id()}
    )
