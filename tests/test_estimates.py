"""Tests that compare queries with no exact SQL equivalent against brute-force results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from lakeweir.operators.profiling import estimate_distinct_keys, find_hot_keys
from lakeweir.orders import layouts, reports
from tests.support import multiset, create_df, run_duckdb_query

PARAMETRIZE_FEEDS = pytest.mark.parametrize("feed", ["odd", "sample"])


@PARAMETRIZE_FEEDS
def test_key_estimates_are_within_five_percent(spark, feeds, feed):
    sql = """SELECT grouping(destinationstate) = 1, destinationstate, count(*),
            count(DISTINCT (invoiceid, itemid))
        FROM order_changes WHERE invoiceid IS NOT NULL AND itemid IS NOT NULL
        GROUP BY ROLLUP (destinationstate)"""
    exact_counts = {row[:3]: row[3] for row in run_duckdb_query(sql, feeds[feed])[1]}
    report_df = reports.approx_keys_per_partition(spark, feeds[feed])
    estimates = {row[:3]: row[3] for row in report_df.collect()}

    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_key_estimates_are_accurate_beyond_sketch_exact_range(spark):
    changes_df = spark.range(600_000).selectExpr(
        "id % 300000 AS key", "id % 2 AS state"
    )
    report_df = estimate_distinct_keys(changes_df, ["key"], ["state"])
    estimates = {row.state: row.approx_keys for row in report_df.collect()}

    assert estimates == pytest.approx({0: 150_000, 1: 150_000, None: 300_000}, rel=0.05)


@PARAMETRIZE_FEEDS
def test_lag_percentiles_are_within_rank_error(spark, feeds, feed):
    sql = """SELECT landed_at, replicadmstimestamp
        FROM order_changes JOIN landing_files USING (file_id)
        WHERE replicadmstimestamp IS NOT NULL"""
    lags_by_date = defaultdict(list)
    for landed_at, changed_at in run_duckdb_query(sql, feeds[feed])[1]:
        lags_by_date[landed_at.date()].append((landed_at - changed_at).total_seconds())
    daily_stats = reports.approx_arrival_lag(spark, feeds[feed]).collect()

    assert {(row.landed_date, row.records, row.max_lag) for row in daily_stats} == {
        (day, len(lags), max(lags)) for day, lags in lags_by_date.items()
    }
    for row in daily_stats:
        lags = lags_by_date[row.landed_date]
        for quantile, estimate in zip(
            (0.5, 0.95, 0.99), (row.p50_lag, row.p95_lag, row.p99_lag)
        ):
            assert (
                sum(lag <= estimate for lag in lags)
                >= (quantile - 0.002) * len(lags) - 1
            )
            assert (
                sum(lag < estimate for lag in lags)
                <= (quantile + 0.002) * len(lags) + 1
            )


def test_finds_hot_keys_among_many_rare_keys(spark):
    keys = [*range(20_000), *[None] * 9_000, *[-1] * 300, *[-2] * 280]
    random.Random(3).shuffle(keys)
    changes_df = create_df(spark, "key int", *[(key,) for key in keys])

    assert multiset(find_hot_keys(changes_df, ["key"], one_in=100)) == multiset(
        (key, count, len(keys))
        for key, count in Counter(keys).items()
        if count * 100 >= len(keys)
    )


def test_compaction_preserves_rows_and_writes_one_file_per_state(spark, feeds):
    sql = """SELECT destinationstate FROM silver_orders
        UNION ALL
        SELECT destinationstate FROM order_changes SEMI JOIN landing_files USING (file_id)"""
    expected_counts = Counter(
        state for (state,) in run_duckdb_query(sql, feeds["odd"])[1]
    )
    report = layouts.compact_small_files(spark, feeds["odd"]).collect()
    before, after = (
        [row for row in report if row.stage == stage] for stage in ("before", "after")
    )

    for stage_rows in (before, after):
        assert {
            row.destinationstate: row.row_count for row in stage_rows
        } == expected_counts
    assert max(row.files for row in before) == 4 and {row.files for row in after} == {1}
