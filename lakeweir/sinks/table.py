"""A Parquet table with atomic writes that requires only Spark and shared storage."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce
from typing import Any
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from lakeweir.errors import CommitConflict, TableError
from lakeweir.functions.columns import quote_identifiers
from lakeweir.operators.bounded import create_literal_df, create_empty_df
from lakeweir.operators.key_filter import KeyFilter
from lakeweir.operators.merge import DELETE, INSERT, UPDATE, Clause, Merge
from lakeweir.operators.outcomes import BoundMerge
from lakeweir.schemas.conform import enforce_schema
from lakeweir.sinks import maintenance
from lakeweir.sinks.commits import Commit, CommitLog, WriterProgress, DataFolder
from lakeweir.sinks.definition import TableDefinition
from lakeweir.sinks.folders import TableFolders
from lakeweir.sinks.partitions import partition_path
from lakeweir.sinks.strategies import write_merge, write_row_changes
from lakeweir.workspace import require_shared_storage, staging

MAX_COMMIT_ATTEMPTS = 20
MAX_FOLDERS = 32

_APPEND_ONLY_OPERATIONS = ("create", "append")
_NO_DATA_CHANGE_OPERATIONS = ("alter", "compact")

logger = logging.getLogger(__name__)

_merge_locks: WeakValueDictionary[str, threading.RLock] = WeakValueDictionary()
_merge_locks_guard = threading.Lock()


def _get_merge_lock(path: str) -> threading.RLock:
    with _merge_locks_guard:
        return _merge_locks.setdefault(path, threading.RLock())


class Table:
    """A versioned table stored in a folder.

    Each write atomically commits a new version and returns its number. Writers use optimistic
    concurrency control and retry on conflict, so concurrent writes are serializable. Files are
    never deleted, and all versions stay readable. A write that leaves more than
    :data:`MAX_FOLDERS` active folders triggers a compaction, so commit file size and file listing
    cost do not grow with the number of writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        require_shared_storage(spark, path)
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = CommitLog(spark, self.path)
        self.folders = TableFolders(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.current_snapshot() is not None

    def create(
        self, definition: TableDefinition, rows: DataFrame | None = None
    ) -> Table:
        """Create the table as version 0, empty or with the given rows."""
        if self.exists() or not self._create(definition, rows):
            raise TableError(f"there is already a table at {self.path}")
        return self

    def create_if_missing(self, definition: TableDefinition) -> Table:
        """Create an empty table if it does not exist. An existing table keeps its definition."""
        self._create(definition, None)
        return self

    @property
    def definition(self) -> TableDefinition:
        """The table's schema and storage settings."""
        return self.log.read().definition

    def current_snapshot(self) -> int | None:
        """Return the latest version, or None if the table does not exist."""
        return self.log.latest_version()

    def descends_from(self, snapshot: int, ancestor: int) -> bool:
        """Return whether ``snapshot`` is ``ancestor`` or one of its descendants."""
        return 0 <= ancestor <= snapshot

    def receipt(self, writer: str, snapshot: int | None = None) -> Any:
        """Return a writer's last committed progress as of a version, or None."""
        snapshot = self.current_snapshot() if snapshot is None else snapshot
        return (
            None if snapshot is None else self.log.read(snapshot).receipts.get(writer)
        )

    def history(self) -> DataFrame:
        """Return one row per version: ``snapshot_id``, ``made_current_at`` and ``commit_kind``."""
        commits = self._commits(-1, self.log.read().version)
        entries = [
            (c.version, datetime.fromisoformat(c.committed_at), c.kind) for c in commits
        ]
        schema = "snapshot_id bigint, made_current_at timestamp_ntz, commit_kind string"
        return create_literal_df(self.spark, entries, schema)

    def read(self, snapshot: int | None = None) -> DataFrame:
        """Read a version, by default the latest. Later writes do not affect the DataFrame."""
        return self.folders.read(self.log.read(snapshot))

    def read_partition(self, *values: Any) -> DataFrame:
        """Read one partition, given a value per partition column, scanning only its files."""
        commit = self.log.read()
        fields = commit.definition.partition_fields
        literals = [
            lit(v).cast(f.dataType).alias(f.name)
            for v, f in zip(values, fields, strict=True)
        ]
        path_row = (
            self.spark.range(1).select(*literals).select(partition_path(fields)).first()
        )
        return self.folders.read(commit.only(list(path_row)))

    def read_keys(self, keys: DataFrame, snapshot: int | None = None) -> DataFrame:
        """Read the rows matching ``keys``. Nearly all others are filtered out before the shuffle."""
        candidates_df = self.folders.read(self.log.read(snapshot), KeyFilter(keys))
        return candidates_df.join(keys, keys.columns, "semi").select(
            *quote_identifiers(candidates_df.columns)
        )

    def read_appended(self, after: int, upto: int) -> DataFrame:
        """Read the rows appended between versions ``after`` (exclusive) and ``upto`` (inclusive)."""
        commits = self._commits(after, upto)
        added_folders = [
            commit.added
            for commit in commits
            if commit.kind in _APPEND_ONLY_OPERATIONS and commit.added
        ]
        return self.folders.read_rows(added_folders, self.definition)

    def read_changes(self, after: int, upto: int) -> DataFrame:
        """Read the change feed between versions ``after`` (exclusive) and ``upto`` (inclusive).

        Each row has a ``commit_version`` and a ``change_type``: ``insert`` and ``after`` rows were
        added, ``delete`` and ``before`` rows were removed. A rewrite without a stored change feed
        is diffed against the previous version and reported as deletes and inserts.
        """
        commits = self._commits(after, upto)
        change_folders = [
            commit.change_folder for commit in commits if commit.change_folder
        ]
        derived_dfs = [
            self._derive_changes(commit)
            for commit in commits
            if not commit.change_folder
            and commit.kind not in _NO_DATA_CHANGE_OPERATIONS
        ]
        feed_df = self.folders.read_changes(change_folders, self.definition)
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            derived_dfs,
            feed_df,
        )

    def append(self, rows: DataFrame, progress: WriterProgress | None = None) -> int:
        """Append rows, matching columns by name. Extra or missing columns raise an error."""
        return self._write("append", rows, progress, lambda draft, _: draft)

    def overwrite(self, rows: DataFrame, progress: WriterProgress | None = None) -> int:
        """Replace all rows, keeping the table's definition."""
        return self._write(
            "overwrite", rows, progress, lambda draft, _: draft.emptied()
        )

    def overwrite_partitions(
        self, rows: DataFrame, progress: WriterProgress | None = None
    ) -> int:
        """Replace only the partitions present in ``rows`` (dynamic partition overwrite)."""
        return self._write(
            "overwrite",
            rows,
            progress,
            lambda draft, folder: draft.without(folder.partitions),
        )

    def overwrite_keys(self, keys: DataFrame, rows: DataFrame) -> int:
        """Replace all rows matching ``keys`` with any number of rows, without reading the table.

        As with merge-on-read, the old rows are logically deleted and remain until compaction.
        """

        def delete_and_insert(draft: Commit) -> Commit:
            schema = draft.definition.schema
            if draft.data:
                conformed_keys_df = enforce_schema(
                    keys, StructType([schema[name] for name in keys.columns])
                )
                draft = draft.retiring(
                    self.folders.write_keys(conformed_keys_df, draft)
                )
            return draft.adding(
                self.folders.write_rows(enforce_schema(rows, schema), draft)
            )

        return self._commit("overwrite", None, delete_and_insert)

    def merge(
        self, batch_df: DataFrame, rule: Merge, progress: WriterProgress | None = None
    ) -> int:
        """Merge a batch using copy-on-write or merge-on-read, according to the table definition.

        The source is staged before the target version is chosen, so writes during staging cause no
        conflict. Merges within a process are then serialized by a lock, since all but one would
        otherwise waste their join and write. A merge that still conflicts retries the join with
        the same staged source.
        """
        source_df = rule.source_rows(batch_df)
        staged_by_columns: dict[tuple[str, ...], DataFrame] = {}

        def stage_once(rows: DataFrame) -> DataFrame:
            if (columns := tuple(rows.columns)) not in staged_by_columns:
                staged_by_columns[columns] = stage(rows)
            return staged_by_columns[columns]

        def apply_merge(draft: Commit) -> Commit:
            merge = BoundMerge(rule, source_df, draft.definition.schema)
            return write_merge(self.folders, draft, merge, stage_once)

        with staging() as stage:
            if (initial_draft := self.log.read().successor("merge", progress)).data:
                stage_once(
                    BoundMerge(
                        rule, source_df, initial_draft.definition.schema
                    ).numbered_source()
                )
            with _get_merge_lock(self.path):
                return self._commit("merge", progress, apply_merge)

    def update(self, assignments: Mapping[str, str], where: str | None = None) -> int:
        """Set columns to SQL expressions, rewriting only the affected partitions."""
        return self._change_rows(Clause(UPDATE, assignments, where))

    def delete(self, where: str) -> int:
        """Delete the rows matching a SQL condition, rewriting only the affected partitions."""
        return self._change_rows(Clause(DELETE, condition=where))

    def add_missing_columns(self, schema: StructType) -> None:
        """Add any columns in ``schema`` that the table lacks. They are null for existing rows."""

        def get_missing_fields(definition: TableDefinition) -> list[StructField]:
            existing = {name.lower() for name in definition.schema.names}
            return [
                field
                for field in schema.toNullable()
                if field.name.lower() not in existing
            ]

        def evolve_schema(draft: Commit) -> Commit:
            new_schema = StructType(
                [*draft.definition.schema, *get_missing_fields(draft.definition)]
            )
            return replace(
                draft, definition=replace(draft.definition, schema=new_schema)
            )

        if get_missing_fields(self.definition):
            self._commit("alter", None, evolve_schema)

    def restore(self, snapshot: int, progress: WriterProgress | None = None) -> int:
        """Restore the data of an earlier version by committing it as a new version.

        Fails if this would undo a write by a job or stream, which would still treat that input as
        loaded. The writer named in ``progress`` is exempt; see ``Job.roll_back``.
        """
        target_commit = self.log.read(snapshot)

        def apply_restore(draft: Commit) -> Commit:
            later_writers = {
                writer
                for writer, state in draft.receipts.items()
                if state != target_commit.receipts.get(writer)
            }
            if other_writers := later_writers - {progress and progress.writer}:
                raise TableError(
                    f"{sorted(other_writers)} wrote to {self.path} after version {snapshot}"
                )
            return replace(
                draft, data=target_commit.data, retired=target_commit.retired
            )

        return self._commit("restore", progress, apply_restore)

    def compact(self) -> int:
        """Rewrite all rows into one folder, so the new version references no older files."""
        return self._commit(
            "compact", None, partial(maintenance.rewrite_all, self.folders)
        )

    def compact_small_files(
        self, small_bytes: int = maintenance.SMALL_FILE_BYTES
    ) -> int:
        """Compact the small files in each partition, leaving large files unchanged."""
        rewrite = partial(
            maintenance.rewrite_small_files, self.folders, small_bytes=small_bytes
        )
        return self._commit("compact", None, rewrite)

    def pending_deltas(self) -> int:
        """Return the number of pending merge-on-read deltas. :meth:`compact` resets it to 0."""
        return len(self.log.read().retired)

    def obsolete_files(self, keep_from: int | None = None) -> DataFrame:
        """List files not referenced by version ``keep_from`` (default: the latest) or later ones.

        These come from older versions and failed writes, but also from in-progress writes, so
        cleanup must skip files with a recent ``modified_at``.
        """
        latest_version = self.log.read().version
        retained_commits = self._commits(
            (latest_version if keep_from is None else keep_from) - 1, latest_version
        )
        return maintenance.find_unreferenced_files(self.folders, retained_commits)

    def _create(self, definition: TableDefinition, rows: DataFrame | None) -> bool:
        commit = Commit(version=0, kind="create", definition=definition)
        if rows is not None:
            folder = self.folders.write_rows(
                enforce_schema(rows, definition.schema), commit
            )
            commit = commit.adding(folder)
        return self.log.publish(commit)

    def _write(
        self,
        operation: str,
        rows: DataFrame,
        progress: WriterProgress | None,
        filter_existing: Callable[[Commit, DataFolder], Commit],
    ) -> int:
        """Commit rows that do not depend on the table's state, so retries can reuse their files."""
        folders_by_generation: dict[int, DataFolder] = {}

        def apply_write(draft: Commit) -> Commit:
            if draft.generation not in folders_by_generation:
                conformed_df = enforce_schema(rows, draft.definition.schema)
                folders_by_generation[draft.generation] = self.folders.write_rows(
                    conformed_df, draft
                )
            folder = folders_by_generation[draft.generation]
            return filter_existing(draft, folder).adding(folder)

        return self._commit(operation, progress, apply_write)

    def _change_rows(self, clause: Clause) -> int:
        """Run an update or delete as a not-matched-by-source merge with an empty source."""
        rule = Merge(on="false", not_matched_by_source=[clause])
        empty_df = create_empty_df(self.spark, StructType())

        def apply_changes(draft: Commit) -> Commit:
            merge = BoundMerge(rule, empty_df, draft.definition.schema)
            return write_row_changes(self.folders, draft, merge)

        return self._commit(clause.action, None, apply_changes)

    def _commit(
        self,
        operation: str,
        progress: WriterProgress | None,
        build_commit: Callable[[Commit], Commit],
    ) -> int:
        for _ in range(MAX_COMMIT_ATTEMPTS):
            commit = build_commit(self.log.read().successor(operation, progress))
            if self.log.publish(commit):
                logger.info(
                    "%s: %s made version %d", self.path, operation, commit.version
                )
                self._compact_if_crowded(commit)
                return commit.version
            logger.info("%s: another writer took version %d", self.path, commit.version)
        raise CommitConflict(
            f"other writers changed {self.path} {MAX_COMMIT_ATTEMPTS} times in a row"
        )

    def _compact_if_crowded(self, commit: Commit) -> None:
        if len(commit.retired) >= MAX_FOLDERS:
            self.compact()
        elif len(commit.data) > MAX_FOLDERS:
            self._commit(
                "compact",
                None,
                partial(maintenance.rewrite_small_folders, self.folders),
            )

    def _commits(self, after: int, upto: int) -> list[Commit]:
        return [self.log.read(version) for version in range(after + 1, upto + 1)]

    def _derive_changes(self, commit: Commit) -> DataFrame:
        def add_cdc_columns(rows: DataFrame, change_type: str) -> DataFrame:
            version = lit(commit.version).cast("bigint")
            return rows.withColumns(
                {"commit_version": version, "change_type": lit(change_type)}
            )

        if commit.kind in _APPEND_ONLY_OPERATIONS:
            added_folders = [commit.added] if commit.added else []
            return add_cdc_columns(
                self.folders.read_rows(added_folders, commit.definition), INSERT
            )
        previous = self.log.read(commit.version - 1)
        unchanged_slices = (
            previous.pieces & commit.pieces
            if previous.retired == commit.retired
            else set()
        )
        old_df, new_df = (
            self.folders.read(c.keeping(c.pieces - unchanged_slices))
            for c in (previous, commit)
        )
        return add_cdc_columns(old_df.exceptAll(new_df), DELETE).unionByName(
            add_cdc_columns(new_df.exceptAll(old_df), INSERT)
        )
