"""Tests for queries that have a SQL equivalent, checked against DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from lakeweir.llm import queries, queries_sql
from tests.support import multiset, data_folder, queries_with_sql

QUERIES = queries_with_sql((queries, queries_sql))


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, name):
    (query, sql), sample_dir = QUERIES[name], data_folder("sf0.01")
    result = query(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)

        assert result.columns == expected.columns
        assert multiset(result) == multiset(expected.fetchall())
