"""An LSM-style index of all line hashes seen so far, stored as levels of sorted runs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir import storage
from lakeweir.errors import CheckpointError, CommitConflict
from lakeweir.functions.columns import sql_string_literal


class LineIndex:
    """A directory of sorted runs to which batches 0, 1, 2, ... append their new keys.

    Runs are stored as Parquet, bucketed and sorted by key, so Spark can sort-merge join a batch
    against them without shuffling the stored data. Each batch adds one run to level 0. When a level
    reaches ``fanout`` runs, they are compacted into one run on the next level, so the number of
    runs a batch is joined against is logarithmic in the number of batches.

    A batch commits by creating its own manifest, which lists the active runs as of that batch. A
    crash before the commit leaves the index unchanged. ``buckets`` is fixed by the first batch and
    defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        self.fanout = fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if first_manifest := self._manifest(0):
            self.buckets = first_manifest["buckets"]

    def add(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Add a batch of ``(key, doc_id)`` rows and return each new key with its minimum id.

        If the batch is already committed, return its original result without reading ``keys``.
        """
        manifest = self._manifest(batch_id) or self._commit(batch_id, keys)
        return self._read(manifest["added"])

    def unseen(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Return the keys absent from all earlier batches, each with its minimum id."""
        min_doc_ids = keys.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        new_keys = min_doc_ids.repartition(self.buckets, "key")
        for level in reversed(self.levels(batch_id - 1)):
            for run in level:
                new_keys = new_keys.join(
                    self._read(run).select("key").hint("merge"), "key", "left_anti"
                )
        return new_keys

    def levels(self, batch_id: int) -> list[list[str]]:
        """Return the run names on each level as of the given batch's commit."""
        if batch_id < 0:
            return []
        if manifest := self._manifest(batch_id):
            return manifest["levels"]
        raise CheckpointError(f"batch {batch_id} has not been added to {self.folder}")

    def _commit(self, batch_id: int, keys: DataFrame) -> dict:
        new_run = self._write(self.unseen(batch_id, keys))
        levels = self._with_run(self.levels(batch_id - 1), new_run)
        manifest = {"buckets": self.buckets, "added": new_run, "levels": levels}
        if not storage.write_text_if_absent(
            self.spark, self._manifest_path(batch_id), json.dumps(manifest)
        ):
            raise CommitConflict(
                f"another writer added batch {batch_id} to {self.folder}"
            )
        return manifest

    def _with_run(self, levels: list[list[str]], run: str) -> list[list[str]]:
        runs = [*(levels[0] if levels else []), run]
        higher_levels = levels[1:]
        if len(runs) < self.fanout:
            return [runs, *higher_levels]
        compacted = reduce(DataFrame.union, map(self._read, runs)).repartition(
            self.buckets, "key"
        )
        return [[], *self._with_run(higher_levels, self._write(compacted))]

    def _manifest(self, batch_id: int) -> dict | None:
        try:
            return json.loads(
                storage.read_text(self.spark, self._manifest_path(batch_id))
            )
        except FileNotFoundError:
            return None

    def _manifest_path(self, batch_id: int) -> str:
        return f"{self.folder}/batches/{batch_id:010d}.json"

    def _write(self, keys: DataFrame) -> str:
        run = uuid.uuid4().hex
        with self._as_table(run) as table:
            keys.select("key", "doc_id").write.insertInto(table)
        return run

    def _read(self, run: str) -> DataFrame:
        with self._as_table(run) as table:
            return self.spark.table(table)

    @contextmanager
    def _as_table(self, run: str) -> Iterator[str]:
        """Temporarily register a run as an external bucketed table and yield the table name.

        Spark only reads bucketing metadata from its catalog. Dropping the table keeps the files.
        """
        table = f"spark_catalog.default.line_run_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table} (key BINARY, doc_id BIGINT) USING parquet"
            f" CLUSTERED BY (key) SORTED BY (key) INTO {self.buckets} BUCKETS"
            f" LOCATION {sql_string_literal(f'{self.folder}/runs/{run}')}"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")
