"""Stage intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeweir import storage
from lakeweir.errors import LoadError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHARED_MOUNTS_SETTING = "spark.lakeweir.sharedMounts"

Stage = Callable[[DataFrame], DataFrame]


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the cluster's shared directory."""
    return f"{_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to the shared directory and reading it back."""
    return _write_and_read_back(
        rows, new_temp_path(rows.sparkSession, "stage"), rows.sparkSession
    )


@contextmanager
def staged(
    rows: DataFrame, *, reader: SparkSession | None = None, keep_on_error: bool = False
) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block. See :func:`materialize`.

    Unlike a cache, the staged copy returns the same rows on every read, even with nondeterministic
    tie-breaking and executor loss. It also gives Spark accurate size statistics and lets it split
    skewed joins.

    :param reader: the session used to read the copy. Defaults to the DataFrame's session.
    """
    spark = rows.sparkSession
    with storage.scratch_folder(spark, _shared_folder(spark), keep_on_error) as folder:
        yield _write_and_read_back(rows, folder, reader or spark)


@contextmanager
def staging() -> Iterator[Stage]:
    """Yield a function that creates :func:`staged` copies, all of which are deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))


def pin_scan_partitions(rows: DataFrame) -> DataFrame:
    """Plan a scan once so that every action uses the same file splits. No data is persisted."""
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def require_shared_storage(spark: SparkSession, path: str) -> None:
    """On a cluster, raise ``LoadError`` if the path resolves to each executor's local disk."""
    if _is_local_mode(spark):
        return
    location = f"{storage.qualify_path(spark, path)}/"
    mounts = [
        _configured_folder(spark),
        *spark.conf.get(SHARED_MOUNTS_SETTING, "").split(","),
    ]
    shared_prefixes = tuple(
        f"{storage.qualify_path(spark, mount).rstrip('/')}/"
        for mount in mounts
        if mount
    )
    if location.startswith("file:") and not location.startswith(shared_prefixes):
        raise LoadError(
            f"{path} is local; if all machines mount it, set {SHARED_MOUNTS_SETTING}"
        )


def _write_and_read_back(
    rows: DataFrame, folder: str, reader: SparkSession
) -> DataFrame:
    rows.write.parquet(folder, compression="zstd")
    return reader.read.schema(rows.schema).parquet(storage.literal(folder))


def _shared_folder(spark: SparkSession) -> str:
    if folder := _configured_folder(spark):
        return folder
    if not _is_local_mode(spark):
        raise LoadError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _local_temp_folder()


def _configured_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="lakeweir-")
