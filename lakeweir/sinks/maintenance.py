"""Table maintenance: compaction and unreferenced file detection. Query results are unaffected."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from lakeweir.operators.bounded import create_literal_df
from lakeweir.sinks.commits import Commit, PartitionSlice
from lakeweir.sinks.folders import TableFolders

SMALL_FILE_BYTES = 16 * 1024 * 1024

_SLICE_COLUMNS = ["path", "partition"]


def rewrite_all(folders: TableFolders, draft: Commit) -> Commit:
    """Compact all rows into one new folder, applying any pending merge-on-read deletes."""
    return _rewrite_slices(folders, draft, draft.pieces)


def rewrite_small_folders(folders: TableFolders, draft: Commit) -> Commit:
    """Compact the smaller half of the data folders into one."""
    smallest_folders = sorted(draft.data, key=folders.size_of)[
        : len(draft.data) // 2 + 1
    ]
    paths = {folder.path for folder in smallest_folders}
    return _rewrite_slices(folders, draft, {s for s in draft.pieces if s.path in paths})


def rewrite_small_files(
    folders: TableFolders, draft: Commit, small_bytes: int
) -> Commit:
    """Compact each partition's slices whose average file size is below ``small_bytes``."""
    files_df = folders.listing()
    # Safe to collect: at most one row per slice, and the commit already lists every slice.
    small_slices = (
        files_df.join(_slices_to_df(files_df, draft.pieces), _SLICE_COLUMNS, "semi")
        .groupBy(_SLICE_COLUMNS)
        .agg(count("*").alias("files"), avg("size_bytes").alias("mean_bytes"))
        .where(col("mean_bytes") < small_bytes)
        .collect()
    )
    file_counts = Counter()
    for row in small_slices:
        file_counts[row.partition] += row.files
    to_compact = {
        PartitionSlice(row.path, row.partition)
        for row in small_slices
        if file_counts[row.partition] > 1
    }
    return _rewrite_slices(folders, draft, to_compact)


def find_unreferenced_files(
    folders: TableFolders, commits: Sequence[Commit]
) -> DataFrame:
    """Return ``file_path``, ``size_bytes`` and ``modified_at`` for files no given commit uses."""
    referenced: set[PartitionSlice] = set()
    for commit in commits:
        referenced |= commit.pieces | {
            PartitionSlice(keys.path, "") for keys in commit.retired
        }
        if commit.change_folder:
            referenced.add(PartitionSlice(commit.change_folder, ""))
    files_df = folders.listing().where("path != ''")
    return files_df.join(
        _slices_to_df(files_df, referenced), _SLICE_COLUMNS, "anti"
    ).drop(*_SLICE_COLUMNS)


def _rewrite_slices(
    folders: TableFolders, draft: Commit, slices: set[PartitionSlice]
) -> Commit:
    if not slices:
        return draft
    df = folders.read(draft.keeping(slices))
    if not draft.definition.partition_by:
        df = df.hint("rebalance")
    return draft.keeping(draft.pieces - slices).adding(folders.write_rows(df, draft))


def _slices_to_df(files_df: DataFrame, slices: Collection[PartitionSlice]) -> DataFrame:
    return create_literal_df(
        files_df.sparkSession, slices, "path string, partition string"
    )
