"""Incremental line deduplication: remove lines that already appear in an earlier document.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
Keys are compared by their 128-bit hashes. A key shorter than :data:`MIN_KEY_CHARS` code points is
never treated as a duplicate.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    percentile_approx,
    when,
)

from lakeweir.llm.frames import unique_column_name
from lakeweir.llm.line_index import LineIndex
from lakeweir.llm.tasks import map_arrow_chunks, sanitize_text
from lakeweir.workspace import materialize, new_temp_path

MIN_KEY_CHARS = 10

_DEDUP_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)
_DEDUP_RESULT_DDL = "struct<text: string, n_lines: bigint, n_dropped: bigint>"


def dedup_batch(docs: DataFrame, index: LineIndex, batch_id: int) -> DataFrame:
    """Drop lines whose key appears in an earlier batch or under a smaller ``doc_id`` in this batch.

    In the output, ``text`` holds the remaining lines, ``n_lines`` the original line count and
    ``n_dropped`` the number removed. Existing columns with these names are overwritten, and all
    others are preserved.

    The first document containing a key keeps every line with that key. Null or empty text counts as
    one empty line and yields empty text. Rows that share an id count as one document. Rows with a
    null id keep all their lines and are not indexed. Rerunning a batch is idempotent.
    """
    return _drop_duplicate_lines(docs, index.add(batch_id, _explode_line_keys(docs)))


def dedup_lines(
    docs: DataFrame, *, batches: int = 4, index: LineIndex | None = None
) -> DataFrame:
    """Deduplicate lines across a whole corpus, following the rules of :func:`dedup_batch`.

    Documents are added to an empty index in ascending id ranges. The result does not depend on
    ``batches``. Pass an ``index`` to continue with incremental loads, starting at batch ``batches``.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    index = index or LineIndex(
        docs.sparkSession, new_temp_path(docs.sparkSession, "lines")
    )
    quantiles = [i / batches for i in range(batches)]
    lower_bounds = (
        docs.agg(percentile_approx("doc_id", quantiles)).first()[0] or [0] * batches
    )
    key_owners = []
    for batch_id, lower_bound in enumerate(lower_bounds):
        batch_docs = docs.where(col("doc_id") >= lower_bound) if batch_id else docs
        if batch_id + 1 < batches:
            batch_docs = batch_docs.where(col("doc_id") < lower_bounds[batch_id + 1])
        key_owners.append(index.add(batch_id, _explode_line_keys(batch_docs)))
    return _drop_duplicate_lines(docs, reduce(DataFrame.union, key_owners))


def _explode_line_keys(docs: DataFrame) -> DataFrame:
    keys = map_arrow_chunks(_distinct_keys, "array<binary>", sanitize_text("text"))
    doc_keys = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", keys.alias("keys")
    )
    return doc_keys.select(explode("keys").alias("key"), "doc_id")


def _drop_duplicate_lines(docs: DataFrame, key_owners: DataFrame) -> DataFrame:
    """Drop lines whose key is not assigned to their document in ``key_owners``.

    Each key is joined only to its owner, so a line present in every document creates no hot key.
    Materializing the owners first lets Spark split a skewed join when many ids are equal or null.
    """
    keys_col = unique_column_name(docs, "own_keys")
    result_col = unique_column_name(docs, "kept_lines")
    doc_keys = materialize(
        key_owners.groupBy("doc_id").agg(collect_list("key").alias(keys_col))
    )
    keys = when(col("doc_id").isNotNull(), coalesce(keys_col, array()))
    result = map_arrow_chunks(
        _filter_lines, _DEDUP_RESULT_DDL, sanitize_text("text"), keys
    )
    joined = docs.join(doc_keys, "doc_id", "left").withColumn(result_col, result)
    return joined.withColumns(
        {name: col(result_col)[name] for name in _DEDUP_RESULT_TYPE.names}
    ).drop(keys_col, result_col)


def _line_key(line: bytes) -> bytes | None:
    """Return the hash of the normalized line, or None if it is too short to deduplicate.

    On bytes, ``strip`` and ``lower`` only affect ASCII. A code point takes at most four bytes, so
    only short keys need decoding to check their length.
    """
    key = line.strip().lower()
    if len(key) < 4 * MIN_KEY_CHARS and len(key.decode()) < MIN_KEY_CHARS:
        return None
    return xxhash.xxh3_128_digest(key)


def _split_lines(texts: pa.Array) -> list[list[bytes]]:
    return [text.split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()]


def _distinct_keys(texts: pa.Array) -> pa.Array:
    keys = [list(set(map(_line_key, lines)) - {None}) for lines in _split_lines(texts)]
    return pa.array(keys, pa.list_(pa.binary()))


def _filter_lines(texts: pa.Array, own_keys: pa.Array) -> pa.Array:
    rows = []
    for lines, keys in zip(_split_lines(texts), own_keys.to_pylist()):
        allowed = {None, *(keys or ())}
        filtered = (
            lines
            if keys is None
            else [line for line in lines if _line_key(line) in allowed]
        )
        rows.append((b"\n".join(filtered), len(lines), len(lines) - len(filtered)))
    return pa.array(rows, _DEDUP_RESULT_TYPE)
