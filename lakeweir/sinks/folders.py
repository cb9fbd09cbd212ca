"""Read and write a table's Parquet folders. Folders are immutable once written.

    rows/_generation=0/_write=<id>/_part0=BX-4258/part-....zstd.parquet
    retired/_generation=1/_write=<id>/...       delete keys from a merge-on-read merge
    changes/_version=7/_write=<id>/...          change feed from a merge

Each level is a Spark partition directory, so a single scan can read any number of writes.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, regexp_extract, rtrim
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeweir import storage
from lakeweir.functions.columns import quote_identifiers, build_join_condition
from lakeweir.functions.times import to_utc
from lakeweir.operators.bounded import create_empty_df
from lakeweir.operators.key_filter import KeyFilter
from lakeweir.sessions import clone_session
from lakeweir.sinks import partitions
from lakeweir.sinks.commits import Commit, DeleteKeyFolder, DataFolder
from lakeweir.sinks.definition import TableDefinition

# Spark broadcasts delete keys up to this size, so pre-filtering would have no benefit.
FEW_KEY_BYTES = 1024 * 1024
MAX_OPEN_FILES = 32

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_GENERATION = StructField("_generation", LongType())
_VERSION = StructField("_version", LongType())
_WRITE = StructField("_write", StringType())
_FILE_LOCATION_PATTERN = (
    r"/((?:rows|retired|changes)/[^/]+/_write=\w+)/((?:_part[^/]+/)*)[^/]+$"
)


def rebalance_for_write(df: DataFrame, definition: TableDefinition) -> DataFrame:
    """Rebalance so that small partitions get one file and skewed ones are split across tasks."""
    partition_columns = [field.name for field in definition.partition_fields]
    return (
        df.hint("rebalance", *quote_identifiers(partition_columns))
        if partition_columns
        else df
    )


def _with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Bind the DataFrame to a session with concurrent output writers, unless already configured.

    Without them, each task buffers all its rows uncompressed to sort by partition. With them, it
    writes rows directly and sorts only the remainder after reaching ``MAX_OPEN_FILES`` partitions.
    """
    if df.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is not None:
        return df
    write_session = clone_session(
        df.sparkSession, {_OPEN_FILES_SETTING: MAX_OPEN_FILES}
    )
    return create_empty_df(write_session, df.schema).union(df)


def _expand_deletes_by_generation(deletes_df: DataFrame, commit: Commit) -> DataFrame:
    """Explode each delete key into one row per older data generation in the commit."""
    generations = lit(sorted({folder.generation for folder in commit.data})).cast(
        "array<bigint>"
    )
    older = F.filter(generations, lambda generation: generation < col(_GENERATION.name))
    return deletes_df.drop(_WRITE.name).withColumn(_GENERATION.name, explode(older))


def _exclude_deleted_rows(
    df: DataFrame, deletes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    keys_match = build_join_condition("stored", "retired", keys, null_safe=True)
    is_deleted = expr(f"{keys_match} AND stored._generation < retired._generation")
    return df.alias("stored").join(deletes_df.alias("retired"), is_deleted, "anti")


class TableFolders:
    """Reads and writes the data files of a path-based table."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._table_path = table_path

    def write_rows(self, df: DataFrame, commit: Commit) -> DataFolder:
        """Write rows for a pending commit using the table's partitioning and compression."""
        return self.write_gathered(rebalance_for_write(df, commit.definition), commit)

    def write_gathered(self, df: DataFrame, commit: Commit) -> DataFolder:
        """Like :meth:`write_rows`, but skip rebalancing for data already clustered by partition."""
        path = f"rows/_generation={commit.generation}/_write={uuid.uuid4().hex}"
        fields = commit.definition.partition_fields
        if not fields:
            self._write(df, path, commit.definition)
            return DataFolder(path, [""])
        labels = partitions.build_labels(fields)
        labeled_df = _with_concurrent_writers(df.withColumns(labels))
        self._write(labeled_df, path, commit.definition, list(labels))
        pattern = "/".join(f"{name}=*" for name in labels)
        return DataFolder(
            path, storage.glob_paths(self._spark, f"{self._table_path}/{path}", pattern)
        )

    def write_keys(self, keys: DataFrame, commit: Commit) -> DeleteKeyFolder:
        """Write the delete keys for a pending commit."""
        path = f"retired/_generation={commit.generation + 1}/_write={uuid.uuid4().hex}"
        self._write(keys, path, commit.definition)
        return DeleteKeyFolder(path, keys.columns)

    def write_changes(self, changes_df: DataFrame, commit: Commit) -> str:
        """Write the change feed for a pending commit."""
        path = f"changes/_version={commit.version}/_write={uuid.uuid4().hex}"
        self._write(changes_df, path, commit.definition)
        return path

    def read(self, commit: Commit, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read a table version, excluding rows deleted by a later generation.

        ``key_filter`` prunes both the data and the delete keys before the anti join. Rows in the
        latest generation skip the join, since no delete key applies to them. For large delete sets,
        only older rows that may match a delete key are joined. Nearly all of those are deleted, so
        the join runs on the key columns first, then on full rows only for the few that remain.
        """
        scan_df = self._scan_rows(commit.data, commit.definition)
        scan_df = key_filter.passing(scan_df) if key_filter else scan_df
        output_columns = quote_identifiers(commit.definition.schema.names)
        if not commit.retired:
            return scan_df.select(*output_columns)
        is_latest = col(_GENERATION.name) == commit.generation
        df = scan_df.where(~is_latest)
        for join_keys in sorted({tuple(folder.columns) for folder in commit.retired}):
            folders = [
                folder
                for folder in commit.retired
                if tuple(folder.columns) == join_keys
            ]
            deletes_df = self._scan_keys(folders, commit.definition)
            if key_filter and set(key_filter.columns) <= set(join_keys):
                deletes_df = key_filter.passing(deletes_df)
            unmatched_dfs = []
            if not key_filter and sum(map(self.size_of, folders)) > FEW_KEY_BYTES:
                delete_filter = KeyFilter(
                    _expand_deletes_by_generation(deletes_df, commit)
                )
                df, unmatched_dfs = delete_filter.passing(df), [
                    delete_filter.failing(df)
                ]
                live_keys_df = _exclude_deleted_rows(df, deletes_df, join_keys).select(
                    *quote_identifiers(join_keys)
                )
                live_filter = KeyFilter(
                    live_keys_df, expected=delete_filter.key_count // 10
                )
                df = live_filter.passing(df)
                deletes_df = live_filter.passing(deletes_df)
            df = reduce(
                DataFrame.unionByName,
                unmatched_dfs,
                _exclude_deleted_rows(df, deletes_df, join_keys),
            )
        return df.unionByName(scan_df.where(is_latest)).select(*output_columns)

    def read_rows(
        self, folders: Sequence[DataFolder], definition: TableDefinition
    ) -> DataFrame:
        """Read the given data folders without applying deletes."""
        return self._scan_rows(folders, definition).select(
            *quote_identifiers(definition.schema.names)
        )

    def read_keys(
        self, folder: DeleteKeyFolder, definition: TableDefinition
    ) -> DataFrame:
        """Read the delete keys in a folder."""
        return self._scan_keys([folder], definition).select(
            *quote_identifiers(folder.columns)
        )

    def read_changes(
        self, paths: Sequence[str], definition: TableDefinition
    ) -> DataFrame:
        """Read stored change feeds, including ``commit_version`` and ``change_type``."""
        fields = [
            *definition.schema,
            StructField("change_type", StringType()),
            _VERSION,
            _WRITE,
        ]
        return self._scan(paths, fields).selectExpr(
            "_version AS commit_version",
            "change_type",
            *quote_identifiers(definition.schema.names),
        )

    def size_of(self, folder: DataFolder | DeleteKeyFolder) -> int:
        """Return the size of a folder in bytes."""
        return storage.size_of(self._spark, f"{self._table_path}/{folder.path}")

    def listing(self) -> DataFrame:
        """List all files, referenced or not, with their write folder ``path`` and ``partition``."""
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(storage.literal(self._table_path))
        return files_df.select(
            col("path").alias("file_path"),
            col("length").alias("size_bytes"),
            to_utc(col("modificationTime")).alias("modified_at"),
            regexp_extract("path", _FILE_LOCATION_PATTERN, 1).alias("path"),
            rtrim(regexp_extract("path", _FILE_LOCATION_PATTERN, 2), lit("/")).alias(
                "partition"
            ),
        )

    def _write(
        self,
        df: DataFrame,
        path: str,
        definition: TableDefinition,
        partition_by: Sequence[str] = (),
    ) -> None:
        writer = df.write.option("compression", definition.compression).partitionBy(
            *partition_by
        )
        writer.parquet(f"{self._table_path}/{path}")

    def _scan_rows(
        self, folders: Sequence[DataFolder], definition: TableDefinition
    ) -> DataFrame:
        """Scan partitions with hashed labels separately so partition pruning works on the rest."""
        fields = definition.partition_fields
        path_groups = defaultdict(list)
        for path, active_partitions in folders:
            for partition in active_partitions:
                path_groups[partitions.hashed_labels(partition)].append(
                    f"{path}/{partition}"
                )
        labels = [
            StructField(name, StringType()) for name in partitions.label_columns(fields)
        ]
        columns = [*definition.schema, _GENERATION, _WRITE, *labels]
        scans = [
            self._scan(paths, columns).withColumns(
                partitions.values_from_labels(fields, hashed)
            )
            for hashed, paths in path_groups.items()
        ]
        return reduce(DataFrame.unionByName, scans or [self._scan([], columns)])

    def _scan_keys(
        self, folders: Sequence[DeleteKeyFolder], definition: TableDefinition
    ) -> DataFrame:
        fields = [definition.schema[name] for name in folders[0].columns]
        return self._scan(
            [folder.path for folder in folders], [*fields, _GENERATION, _WRITE]
        )

    def _scan(self, paths: Sequence[str], fields: Sequence[StructField]) -> DataFrame:
        schema = StructType(list(fields))
        if not paths:
            return create_empty_df(self._spark, schema)
        subdir = paths[0].partition("/")[0]
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._table_path}/{subdir}"
        )
        return reader.parquet(
            *[storage.literal(f"{self._table_path}/{p}") for p in paths]
        )
