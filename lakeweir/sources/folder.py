"""List the files in a landing directory and scan a selected subset."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, col, explode, lit, substr

from lakeweir import storage
from lakeweir.functions.paths import is_marker_file, is_staging_file, get_scheme
from lakeweir.functions.times import to_utc
from lakeweir.operators.bounded import create_literal_df
from lakeweir.sessions import clone_session

MANY_FILES_THRESHOLD = 32

_LISTING_SCHEMA = (
    "file_id string, file_path string, size_bytes bigint, modified_at timestamp_ntz"
)
_PACK_BY_COUNT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "10000g",
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.sources.ignoreDataLocality": "true",
}


class ReadResult(NamedTuple):
    """The records read from a set of files, plus the rejected lines if validation is enabled."""

    rows: DataFrame
    rejected: DataFrame | None = None


@dataclass(frozen=True)
class FileSelection:
    """A subset of a directory listing."""

    files: DataFrame

    def where(self, condition: Column) -> FileSelection:
        """Filter the files by a condition on the listing columns."""
        return FileSelection(self.files.where(condition))

    def load(self, reader: DataFrameReader, *exprs: str) -> DataFrame | None:
        """Scan only these files and select SQL expressions; return None if there are no files.

        Paths are passed explicitly, so no other file can affect the header or inferred schema.
        Spark plans every scan from a file list; ``max_bytes_per_run`` keeps that list short.
        """
        paths = self._paths()
        return _scan(reader, paths).selectExpr(*exprs) if paths else None

    def load_raw(
        self,
        format_name: str,
        *exprs: str,
        settings: Mapping[str, Any] | None = None,
        **options: Any,
    ) -> DataFrame | None:
        """Like :meth:`load`, but for ``text`` or ``binaryFile``, which read files independently.

        Spark looks up explicit paths one by one, but lists a directory in bulk. Large selections
        are therefore loaded by parent directory, provided those contain no other files. A scan's
        file list is fixed when it is created, so files that arrive later are not read.

        :param settings: read in a cloned session with this Spark config. It controls the scan's
            partitioning even when the scan is part of another session's DataFrame.
        """
        paths = self._paths()
        spark = self.files.sparkSession
        spark = clone_session(spark, settings) if settings else spark
        reader = spark.read.format(format_name).options(
            recursiveFileLookup=True, **options
        )
        if len(paths) > MANY_FILES_THRESHOLD:
            scan = _scan(reader, {path.rpartition("/")[0] + "/" for path in paths})
            input_paths = {
                unquote(uri).replace(":///", ":/", 1)
                for uri in storage.get_input_files(scan)
            }
            if input_paths == set(paths):
                return scan.selectExpr(*exprs)
        return _scan(reader, paths).selectExpr(*exprs) if paths else None

    def _paths(self) -> list[str]:
        return self.files.select("file_path").toArrow()["file_path"].to_pylist()


def _scan(reader: DataFrameReader, paths: Iterable[str]) -> DataFrame:
    return reader.load(sorted(map(storage.literal, paths)))


FileFormat = Callable[[FileSelection], ReadResult]


@dataclass(frozen=True)
class FolderStore:
    """A file store that lists a path recursively. On S3 the path is treated as a key prefix."""

    spark: SparkSession
    path: str
    file_format: FileFormat

    def listing(self) -> DataFrame:
        """List the current data files, excluding marker, staging and empty files."""
        empty_listing = create_literal_df(self.spark, [], _LISTING_SCHEMA)
        if not (patterns := self._patterns()):
            return empty_listing
        # Spark plans tasks by file size and data locality, even though only metadata is read here.
        listing_session = clone_session(self.spark, _PACK_BY_COUNT_SETTINGS)
        reader = listing_session.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        path = col("path")
        root = storage.qualify_path(self.spark, self.path)
        is_data_file = ~is_marker_file(path) & ~is_staging_file(
            substr(path, lit(len(root)))
        )
        entries = (
            reader.load(patterns)
            .where(is_data_file)
            .select(
                col("_metadata.file_path").alias("file_id"),
                col("path").alias("file_path"),
                col("length").alias("size_bytes"),
                to_utc(col("modificationTime")).alias("modified_at"),
            )
        )
        # The union rebinds the scan to the caller's session.
        entries = empty_listing.union(entries).coalesce(
            self.spark.sparkContext.defaultParallelism
        )
        # The explode blocks pushdown of joins on file_id. Spark would otherwise push them below the
        # coalesce, where a task re-initializes the other side of the join for every few files.
        return entries.withColumn("file_id", explode(array("file_id")))

    def read(self, files: DataFrame) -> ReadResult:
        """Read the records from a subset of the listed files, which must not be empty."""
        return self.file_format(FileSelection(files))

    def _patterns(self) -> list[str]:
        """Build globs for all files. Spark skips ``_*`` and ``.*`` directories by default."""
        patterns = [self._root]
        prefix = self._root.rstrip("/")
        for _ in range(storage.folder_depth(self.spark, self._root)):
            patterns.append(f"{prefix}/[_.]*/[^_.]*")
            prefix += "/*"
        return [
            pattern for pattern in patterns if storage.has_match(self.spark, pattern)
        ]

    @property
    def _root(self) -> str:
        has_s3_key = (
            get_scheme(self.path) in storage.S3_SCHEMES and self.path.count("/") > 2
        )
        needs_wildcard = has_s3_key and not self.path.endswith("/")
        return storage.literal(self.path) + ("*" if needs_wildcard else "")
