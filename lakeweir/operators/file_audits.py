"""Audit a landing zone for files that were never loaded and for duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    min_by,
    sha2,
    struct,
    substring,
    when,
)

from lakeweir.operators.bounded import is_in_ids, inline_or_materialize
from lakeweir.operators.windows import SlicedWindow
from lakeweir.workspace import materialize

# Tie-break order for events with the same timestamp.
_LANDED, _LISTED, _COMMITTED = range(3)

_HEX_DIGITS_PER_WORD = 15
_FINGERPRINT_WORDS = 3


def find_missed_files(inventory_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Find files that a job with a wall-clock checkpoint listed but never read.

    :param inventory_df: ``file_id``, ``file_path``, ``modified_at`` and ``landed_at``.
    :param runs_df: ``run_id``, ``listed_at`` and ``committed_at``, which is null if the run failed.

    Checkpoints only move forward, so a file is missed if and only if the first run to list it
    skips it. That run and its checkpoint are found on a single event timeline, which avoids a
    cross join of files and runs.
    """
    runs_df = runs_df.where("committed_at IS NOT NULL")
    landings_df = inventory_df.selectExpr(
        "landed_at AS at",
        f"{_LANDED} AS kind",
        "file_id AS id",
        "file_path",
        "modified_at",
    )
    listings_df = runs_df.selectExpr(
        "listed_at AS at", f"{_LISTED} AS kind", "run_id AS id"
    )
    commits_df = runs_df.selectExpr(
        "committed_at AS at", f"{_COMMITTED} AS kind", "run_id AS id"
    )
    timeline_df = landings_df.unionByName(
        listings_df.union(commits_df), allowMissingColumns=True
    )

    event_type = col("kind")
    run = when(event_type == _LISTED, struct("at", "id", "checkpoint_at"))
    return (
        SlicedWindow.over(timeline_df, [], ["at", "kind", "id"])
        .running_max("checkpoint_at", when(event_type == _COMMITTED, col("at")))
        .running_min("next_run", run, descending=True)
        .result()
        .where(
            (event_type == _LANDED)
            & (col("modified_at") <= col("next_run.checkpoint_at"))
        )
        .selectExpr(
            "id AS file_id",
            "file_path",
            "next_run.id AS run_id",
            "next_run.checkpoint_at",
        )
    )


def find_duplicate_files(lines_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Find files with the same lines, in the same order, as a file that was modified earlier.

    A file's fingerprint combines the SHA-256 hashes of each line and its position, so it supports
    partial aggregation and no task needs a whole file. Each duplicate is then joined only to its
    original, regardless of how many duplicates there are.
    """
    # Materialize so fingerprints are computed once and Spark can split skewed groups of duplicates.
    files_df = materialize(_fingerprint_files(lines_df)).join(inventory_df, "file_id")
    content_keys = ["line_count", "fingerprint"]
    original_id = min_by("file_id", struct("modified_at", "file_id")).alias(
        "original_file_id"
    )
    originals_df = files_df.groupBy(content_keys).agg(
        original_id, count("*").alias("deliveries")
    )
    return (
        files_df.join(
            inline_or_materialize(originals_df.where("deliveries > 1")), content_keys
        )
        .where("file_id != original_file_id")
        .select("file_id", "file_path", "original_file_id", "line_count")
    )


def _fingerprint_files(lines_df: DataFrame) -> DataFrame:
    """Compute ``line_count`` and ``fingerprint`` for each file, excluding header-only files."""
    words = [
        conv(
            substring("digest", 1 + i * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD),
            16,
            10,
        )
        for i in range(_FINGERPRINT_WORDS)
    ]
    fingerprint = concat_ws(":", *[bit_xor(word.cast("bigint")) for word in words])
    return (
        _with_positions(lines_df)
        .withColumn("digest", sha2(concat_ws(":", "position", "line_text"), 256))
        .groupBy("file_id")
        .agg(count("*").alias("line_count"), fingerprint.alias("fingerprint"))
        .where("line_count > 1")
    )


def _with_positions(lines_df: DataFrame) -> DataFrame:
    """Add a consecutive ``position`` per file, sorting only files with gaps in ``line_no``."""
    is_gapless = (F.min("line_no") == 1) & (F.max("line_no") == count("*"))
    files_df = lines_df.groupBy("file_id").agg(is_gapless.alias("is_gapless"))
    files_with_gaps_df = inline_or_materialize(
        files_df.where("NOT is_gapless").select("file_id")
    )
    numbered_df = lines_df.withColumn("position", col("line_no"))
    if files_with_gaps_df.isEmpty():
        return numbered_df
    has_gaps = is_in_ids("file_id", files_with_gaps_df)
    window = SlicedWindow.over(lines_df.where(has_gaps), ["file_id"], ["line_no"])
    gapless_df = numbered_df.join(files_with_gaps_df, "file_id", "anti")
    return gapless_df.unionByName(window.row_number("position").result())
