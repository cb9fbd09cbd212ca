"""Tests that loads produce the same results when lost shuffle output is recomputed."""

from __future__ import annotations

import pytest

from lakeweir.orders import batches, batches_sql, merges, merges_sql
from tests.support import (
    NO_BROADCAST_CONF,
    QueryResult,
    assert_matches_sql,
    losing_shuffle_outputs,
    queries_with_sql,
    session_settings,
)

QUERIES = queries_with_sql((batches, batches_sql), (merges, merges_sql))


@pytest.mark.parametrize(
    "name", ["merge_with_deletes", "merge_on_read", "rank_changes"]
)
def test_lost_shuffle_output_does_not_change_results(spark, feeds, name):
    query, sql = QUERIES[name]
    with session_settings(spark, NO_BROADCAST_CONF), losing_shuffle_outputs(
        spark
    ) as lost_outputs:
        result_df = query(spark, feeds["sample"])
        result = QueryResult(result_df.dtypes, result_df.collect())

    assert lost_outputs
    assert_matches_sql(result, sql, feeds["sample"])
