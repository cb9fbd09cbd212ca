"""Tests for prefix sums and the shard assignment based on them."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import accumulate

from pyspark.sql.functions import col

from lakeweir.llm.prefix_sums import with_prefix_sums
from lakeweir.llm.queries import balanced_shards
from lakeweir.llm.sharding import assign_shards, record_size
from tests.llm.support import EDGE_CASE_DOCS, documents, sample_rows
from tests.support import multiset, data_folder, create_df, plan_of


def shard_docs(docs, n_shards):
    return assign_shards(docs, n_shards, record_size("text"), [col("doc_id")])


def slots_by_shard(rows) -> dict[int, list[int]]:
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    return {shard: sorted(shard_slots) for shard, shard_slots in slots.items()}


def test_prefix_sums_match_running_total_regardless_of_partition_count(spark):
    rng = random.Random(0)
    rows = [(None if n % 3 == 0 else n % 5, n, rng.randrange(100)) for n in range(900)]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1]))
    prefix_sums = accumulate((weight for _, _, weight in sorted_rows), initial=0)
    expected = multiset(
        (*row, prefix_sum) for row, prefix_sum in zip(sorted_rows, prefix_sums)
    )

    for n_partitions in ("1", "8"):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        df = create_df(session, "hot int, n int, weight int", *rows)
        order_by = [col("hot"), col("n")]
        weights = {"before": col("weight")}
        result, totals = with_prefix_sums(df, order_by, weights)

        assert multiset(result) == expected
        assert totals == {"before": sum(weight for _, _, weight in rows)}


def test_shards_are_contiguous_gapless_and_within_one_document_of_mean_size(spark):
    result = balanced_shards(spark, data_folder("sf0.01"))
    rows = sorted(result.collect())
    texts = {
        doc_id: text.encode()
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }

    expected = [
        (n, len(text) + 8, zlib.crc32(text)) for n, text in sorted(texts.items())
    ]
    assert [row[:3] for row in rows] == expected
    assert [(row.shard, row.slot) for row in rows] == sorted(
        (row.shard, row.slot) for row in rows
    )
    slots = slots_by_shard(rows)
    assert slots == {shard: list(range(len(slots[shard]))) for shard in range(24)}
    mean_shard_size = sum(row.size for row in rows) / 24
    max_doc_size = max(row.size for row in rows)
    for shard in slots:
        assert (
            abs(sum(row.size for row in rows if row.shard == shard) - mean_shard_size)
            <= max_doc_size
        )
    assert not any(
        keyword in plan_of(result) for keyword in ("Python", "SinglePartition")
    )


def test_assigns_slots_to_all_edge_case_rows_and_preserves_columns(spark):
    docs = documents(
        spark, EDGE_CASE_DOCS, "rank", "own_bytes", "range_partition", "shard"
    )
    result = shard_docs(docs, 5)

    assert multiset(result.drop("shard", "slot")) == multiset(docs.drop("shard"))
    slots = slots_by_shard(result.collect())
    assert all(
        0 <= shard < 5 and shard_slots == list(range(len(shard_slots)))
        for shard, shard_slots in slots.items()
    )
    assert {row.shard for row in result.where("doc_id IS NULL").collect()} == {0}


def test_duplicate_rows_are_distributed_evenly(spark):
    slots = slots_by_shard(
        shard_docs(documents(spark, [(7, "same")] * 120), 4).collect()
    )

    assert slots == dict.fromkeys(range(4), list(range(30)))


def test_empty_input_produces_no_shards(spark):
    assert shard_docs(documents(spark, []), 3).collect() == []
