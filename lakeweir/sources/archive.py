"""A landing store backed by a file inventory table and a file content table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lakeweir.functions.paths import as_s3a, check_scheme, is_marker_file
from lakeweir.operators.bounded import is_in_ids
from lakeweir.sources.folder import ReadResult


def filter_files_by_prefix(
    inventory_df: DataFrame, prefix: str, protocol: str | None = None
) -> DataFrame:
    """Filter an inventory to data files whose ``file_path`` starts with ``prefix``, at any depth.

    The ``s3`` and ``s3a`` schemes are equivalent. Adds a ``read_path`` column with the path to open.
    """
    check_scheme(prefix)
    path = col("file_path")
    files_df = inventory_df.where(
        as_s3a(path).startswith(as_s3a(lit(prefix))) & ~is_marker_file(path)
    )
    return files_df.withColumn("read_path", as_s3a(path) if protocol == "s3a" else path)


@dataclass(frozen=True)
class ArchiveStore:
    """An archive of landed files, with their metadata and content stored in two tables.

    :param inventory: ``file_id``, ``file_path``, ``size_bytes`` and ``modified_at`` of each file.
    :param content: the records or raw lines of the files, each with its integer ``file_id``.
    :param decode: parses the content into records, if it is not already parsed.
    """

    inventory: DataFrame
    content: DataFrame
    decode: Callable[[DataFrame], ReadResult] = ReadResult

    def where(self, condition: Column) -> ArchiveStore:
        """Return a copy of the store with its inventory filtered by ``condition``."""
        return ArchiveStore(self.inventory.where(condition), self.content, self.decode)

    def listing(self) -> DataFrame:
        """List the files in the store."""
        return self.inventory.select(
            "file_id", "file_path", "size_bytes", "modified_at"
        )

    def read(self, files_df: DataFrame) -> ReadResult:
        """Read the records of the given files from the listing."""
        return self.decode(
            self.content.where(is_in_ids("file_id", files_df.select("file_id")))
        )
