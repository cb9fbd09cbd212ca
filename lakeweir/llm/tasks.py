"""Running this package's NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

from lakeweir import storage
from lakeweir.llm.arrays import get_bytes_and_offsets
from lakeweir.workspace import new_temp_path

CHUNK_BYTES = 4 << 20

_LIBRARY_DIR = Path(__file__).resolve().parents[1]
_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def sanitize_text(text: Column | str) -> Column:
    """A text column as tasks get it: null is empty, and invalid UTF-8 is replaced."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_arrow_chunks(
    compute: Callable[..., pa.Array], result: str, *columns: Column
) -> Column:
    """A column of type ``result`` that ``compute`` derives from Arrow arrays of ``columns``.

    The first column is text or binary and never null. Each call gets about :data:`PIECE_BYTES` of
    it, in whole rows, so that a task's memory does not depend on Spark's batch size.
    """
    ship_library(SparkSession.active())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for rows in pieces(arrays[0]):
                yield compute(*(array[rows] for array in arrays))

    run.__name__ = getattr(compute, "func", compute).__name__
    fields = [column.alias(f"input_{n}") for n, column in enumerate(columns)]
    # Otherwise the optimizer repeats the call in every filter and field that uses its result.
    return arrow_udf(run, result).asNondeterministic()(struct(*fields))


def pieces(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of rows with about ``size`` bytes of text each.

    After each, Arrow hands back its freed buffers, of which it would keep over 100 MB per worker.
    """
    starts = get_bytes_and_offsets(texts)[1][:-1]
    firsts = np.flatnonzero(np.diff(starts // size, prepend=-1)).tolist()
    for first, stop in pairwise([*firsts, len(texts)]):
        yield slice(first, stop)
        pa.default_memory_pool().release_unused()


def distribute_file(spark: SparkSession, label: str, content: bytes) -> str:
    """Give every executor, also a later one, a local copy. Returns its ``SparkFiles`` name."""
    name = f"{label}-{uuid.uuid4().hex}"
    spark.sparkContext.addFile(_write_shared_file(spark, name, content))
    return name


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in tasks, unless it already came as an archive."""
    if spark.sparkContext in _contexts_with_library or not _LIBRARY_DIR.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _LIBRARY_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_LIBRARY_DIR.parent).as_posix(), module.read_bytes()
            )
    name = f"{_LIBRARY_DIR.name}-{uuid.uuid4().hex}.zip"
    spark.sparkContext.addPyFile(_write_shared_file(spark, name, content.getvalue()))
    _contexts_with_library.add(spark.sparkContext)


def _write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    path = f"{new_temp_path(spark, 'shipped')}/{name}"
    storage.write_bytes(spark, path, content)
    return storage.qualify_path(spark, path)
