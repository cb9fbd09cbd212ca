"""On-disk storage for a tokenized corpus, in Re-Pair compressed shards with random access.

``shards/`` is Parquet with one single-row row group per shard. A shard holds consecutive whole
documents: their ids, their lengths and the grammar of their tokens. The grammar's rules, expansion
lengths and final sequence are bit-packed. ``index/`` holds each shard's offset in the corpus token
stream. It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lakeweir import storage
from lakeweir.llm import arrays
from lakeweir.llm.byte_bpe import ByteBpe
from lakeweir.llm.grammar import Grammar, compress
from lakeweir.llm.prefix_sums import with_prefix_sums
from lakeweir.llm.tasks import pieces, ship_library, sanitize_text

SHARD_TEXT_BYTES = 2 << 20

# Write one row group per shard, since readers skip and decode whole row groups. One file per shard
# would mean 500,000 files per terabyte.
_SHARD_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
}
_PACKED_COLUMNS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "terminals": pa.int64(),
        **dict.fromkeys(_PACKED_COLUMNS, pa.binary()),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "doc_id": pa.int64(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_COUNT_BYTES = 8


class TokenStore:
    """A token store in a directory. Ids are returned as little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        ship_library(spark)

    def write(
        self,
        docs: DataFrame,
        tokenizer: ByteBpe,
        *,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> TokenStore:
        """Tokenize and write documents in ascending ``doc_id`` order. The directory must be new.

        Null ids sort first, and ties are broken by a hash of the text. Rows are not deduplicated.
        Null text is treated as empty. Documents are never split, so a very long one produces a
        large shard. Empty input produces an empty store. Other columns are ignored.
        """

        def compress_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pieces(batch["text"], shard_text_bytes):
                    yield _encode_shard(
                        batch["doc_id"][chunk], tokenizer.encode(batch["text"][chunk])
                    )

        texts = docs.select(
            col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
        )
        sorted_texts = texts.repartitionByRange("doc_id", xxhash64("text"))
        sorted_texts = sorted_texts.sortWithinPartitions("doc_id", xxhash64("text"))
        shards = sorted_texts.mapInArrow(
            compress_shards, from_arrow_schema(_SHARD_SCHEMA)
        )
        shards_with_id = shards.withColumn("shard", monotonically_increasing_id())
        shards_with_id.write.options(**_SHARD_WRITE_OPTIONS).parquet(
            f"{self.folder}/shards"
        )

        sizes = self._shards().select("shard", "n_tokens")
        index, _ = with_prefix_sums(sizes, [col("shard")], {"start": col("n_tokens")})
        index.write.parquet(f"{self.folder}/index")
        return self

    def documents(self, **derived_columns: Column) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

        Expressions over ``ids`` passed as keyword arguments replace that column. They are evaluated
        in the task that decodes the shard, so only their results are joined with the index.
        """
        derived_columns = derived_columns or {"ids": col("ids")}
        decoded = self._shards().mapInArrow(
            _decode_documents, from_arrow_schema(_DOCUMENT_SCHEMA)
        )
        joined = decoded.withColumns(derived_columns).join(
            self._index().drop("n_tokens"), "shard"
        )
        start = col("start") + col("offset")
        return joined.select(
            "doc_id", start.alias("start"), "n_tokens", *derived_columns
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the ids at offsets ``[start, stop)``, as a row of ``start`` and ``ids`` per shard.

        Only shards overlapping the range are read, and only the overlap is decompressed.
        """

        def slice_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                ids = _unpack_grammar(shard).expand(
                    start - shard["start"], stop - shard["start"]
                )
                slice_start = max(start, shard["start"])
                yield pa.record_batch({"start": [slice_start], "ids": [ids.tobytes()]})

        overlap_end = least(col("start") + col("n_tokens"), lit(stop))
        overlapping = (
            self._index()
            .where(greatest("start", lit(start)) < overlap_end)
            .drop("n_tokens")
        )
        min_shard, max_shard = overlapping.agg(F.min("shard"), F.max("shard")).first()
        shards = self._shards().where(
            col("shard").between(lit(min_shard), lit(max_shard))
        )
        return shards.join(overlapping, "shard").mapInArrow(
            slice_shards, "start bigint, ids binary"
        )

    def _shards(self) -> DataFrame:
        reader = self.spark.read.schema(
            from_arrow_schema(_SHARD_SCHEMA).add("shard", "long")
        )
        return reader.parquet(storage.literal(f"{self.folder}/shards"))

    def _index(self) -> DataFrame:
        reader = self.spark.read.schema("shard bigint, n_tokens bigint, start bigint")
        return reader.parquet(storage.literal(f"{self.folder}/index"))


def _encode_shard(doc_ids: pa.Array, token_ids: pa.Array) -> pa.RecordBatch:
    tokens, offsets = arrays.get_tokens_and_offsets(token_ids)
    grammar = compress(tokens)
    row = {
        "n_tokens": len(tokens),
        "doc_ids": doc_ids.to_pylist(),
        "doc_lengths": np.diff(offsets),
        "terminals": grammar.terminals,
        **{name: _pack(getattr(grammar, name)) for name in _PACKED_COLUMNS},
    }
    return pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _iter_rows(batches):
        lengths = shard["doc_lengths"]
        offsets = arrays.lengths_to_offsets(lengths)
        ids = arrays.to_binary_array(_unpack_grammar(shard).expand(), offsets)
        columns = [
            [shard["shard"]] * len(lengths),
            shard["doc_ids"],
            offsets[:-1],
            lengths,
            ids,
        ]
        yield pa.record_batch(columns, _DOCUMENT_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _unpack_grammar(shard: Mapping) -> Grammar:
    return Grammar(
        shard["terminals"], *(_unpack(shard[name]) for name in _PACKED_COLUMNS)
    )


def _pack(values: np.ndarray) -> bytes:
    """Bit-pack values as a count followed by bit planes, from bit 0 to the highest set bit."""
    values_u32 = values.astype(np.uint32)
    bit_width = int(values_u32.max(initial=0)).bit_length()
    planes = [
        np.packbits(values_u32 & (1 << bit) != 0).tobytes() for bit in range(bit_width)
    ]
    return len(values).to_bytes(_COUNT_BYTES, "little") + b"".join(planes)


def _unpack(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:_COUNT_BYTES], "little")
    planes = np.frombuffer(packed, np.uint8)[_COUNT_BYTES:].reshape(
        -1, max((count + 7) // 8, 1)
    )
    values = np.zeros(count, np.uint32)
    for plane in planes[::-1]:
        values <<= 1
        values |= np.unpackbits(plane, count=count)
    return values.astype(np.int64)
