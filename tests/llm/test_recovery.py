"""Tests that query results are unchanged when shuffle outputs are recomputed."""

from __future__ import annotations

import pytest

from lakeweir.llm import corpus, frames, queries
from tests.support import (
    NO_BROADCAST_CONF,
    multiset,
    data_folder,
    losing_shuffle_outputs,
    session_settings,
)

QUERIES = [
    queries.quality_scores,
    queries.stored_tokens,
    queries.page_articles,
    queries.training_batches,
    queries.nearest_embeddings,
    queries.rule_verdicts,
    queries.balanced_shards,
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.lexicon_round_trip,
]


@pytest.fixture(scope="module")
def scattered(spark, tmp_path_factory) -> str:
    """Write the sample corpus with several files per table and return its directory."""
    output_dir = tmp_path_factory.mktemp("scattered")
    for name in ("documents", "labels", "pages", "embeddings"):
        df = corpus.table(spark, data_folder("sf0.001"), name)
        df.repartition(3).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_by_file_layout_disabled_broadcasts_and_shuffle_loss(
    spark, monkeypatch, scattered, query
):
    expected = multiset(query(spark, data_folder("sf0.001")))
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    with session_settings(spark, NO_BROADCAST_CONF), losing_shuffle_outputs(
        spark
    ) as shuffle_losses:
        actual = multiset(query(spark, scattered))

    assert shuffle_losses and expected and actual == expected
