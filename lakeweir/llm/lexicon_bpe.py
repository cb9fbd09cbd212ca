"""BPE encoding and decoding with a compiled lexicon of the corpus's frequent words."""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from lakeweir.llm import arrays
from lakeweir.llm.tasks import (
    map_arrow_chunks,
    distribute_file,
    ship_library,
    sanitize_text,
)
from lakeweir.llm.transducer import Transducer, compile_transducer
from lakeweir.llm.vocabularies import read_tokenizer_json
from lakeweir.llm.word_model import SHORT_WORD_BYTES, WordModel
from lakeweir.workspace import staged

_WORD_COUNT_BUFFER_SIZE = 400_000
_WORD_COUNT_SCHEMA = pa.schema({"word": pa.string(), "uses": pa.int64()})


class LexiconBpe:
    """A BPE tokenizer that encodes and decodes like ``tokenizers``, without adding special tokens.

    Words in the lexicon are looked up in a transducer that every executor memory-maps. Other words
    fall back to pairwise merging, so the lexicon affects performance but never the result.

    Ids are packed into binary values as little-endian unsigned 32-bit integers. The methods return
    column expressions over whole texts of any length, and treat null as empty.
    """

    def __init__(self, spark: SparkSession, path: str, words: list[str]):
        tokenizer_json = read_tokenizer_json(spark, path)
        encoded_words = (
            WordModel(tokenizer_json).merge(pa.array(words, pa.string())).to_pylist()
        )
        token_ids = (np.frombuffer(ids, arrays.TOKEN).tolist() for ids in encoded_words)
        lexicon = dict(zip(map(str.encode, words), token_ids))
        self._model_file = distribute_file(spark, "tokenizer", tokenizer_json.encode())
        self._lexicon_file = distribute_file(
            spark, "lexicon", compile_transducer(lexicon)
        )

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, path: str, *, max_words: int = 50_000
    ) -> LexiconBpe:
        """Build a tokenizer with a lexicon from :func:`find_frequent_words` on the ``text`` column."""
        return cls(docs.sparkSession, path, find_frequent_words(docs, path, max_words))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids."""
        return map_arrow_chunks(self._encode, "binary", sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to space-separated tokens, keeping special tokens and end-of-word markers."""
        return map_arrow_chunks(self._decode, "string", coalesce(ids, lit(b"")))

    def encode_and_decode(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""
        return map_arrow_chunks(
            self._both, "struct<ids: binary, decoded: string>", sanitize_text(text)
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        model = _load_model(self._model_file)
        words_per_text = [model.words(text) for text in texts.to_pylist()]
        words = pa.array(
            list(chain.from_iterable(words_per_text)), pa.string()
        ).dictionary_encode()
        is_hit, lexicon_ids = _load_transducer(self._lexicon_file).look_up(
            words.dictionary
        )
        ids = pa.concat_arrays(
            [lexicon_ids, model.merge(words.dictionary.filter(~is_hit))]
        )
        positions = (
            np.where(is_hit, np.cumsum(is_hit), len(lexicon_ids) + np.cumsum(~is_hit))
            - 1
        )
        offsets = arrays.lengths_to_offsets(list(map(len, words_per_text)))
        return arrays.concat_binary_parts(
            ids.take(positions[words.indices.to_numpy()]), offsets
        )

    def _decode(self, ids: pa.Array) -> pa.Array:
        return _load_model(self._model_file).decode(ids)

    def _both(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        return pa.StructArray.from_arrays([ids, self._decode(ids)], ["ids", "decoded"])


def find_frequent_words(docs: DataFrame, path: str, max_words: int) -> list[str]:
    """Return up to ``max_words`` of the most frequent short words in the corpus.

    Words that occur only once are excluded, as are all words in a tie that spans the cutoff.
    """
    spark = docs.sparkSession
    ship_library(spark)
    model_file = distribute_file(
        spark, "tokenizer", read_tokenizer_json(spark, path).encode()
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = _load_model(model_file), Counter()
        for text in chain.from_iterable(batch["text"] for batch in batches):
            counts.update(model.words(text.as_py()))
            if len(counts) > _WORD_COUNT_BUFFER_SIZE:
                yield pa.record_batch(
                    [list(counts), list(counts.values())], _WORD_COUNT_SCHEMA
                )
                counts.clear()
        yield pa.record_batch([list(counts), list(counts.values())], _WORD_COUNT_SCHEMA)

    texts = docs.select(sanitize_text("text").alias("text"))
    partial_counts = texts.mapInArrow(count_words, "word string, uses bigint")
    short_words = partial_counts.where(octet_length("word") <= SHORT_WORD_BYTES)
    totals = short_words.groupBy("word").agg(F.sum("uses").alias("uses"))
    with staged(totals.where(col("uses") > 1)) as word_counts:
        # Safe to collect: a corpus of n words has fewer than sqrt(2 n) distinct frequencies.
        remaining, cutoff = max_words, 0
        for freq, num_words in sorted(
            word_counts.groupBy("uses").count().collect(), reverse=True
        ):
            remaining -= num_words
            if remaining < 0:
                cutoff = freq
                break
        return [row.word for row in word_counts.where(col("uses") > cutoff).collect()]


@functools.lru_cache(maxsize=1)
def _load_model(name: str) -> WordModel:
    return WordModel(Path(SparkFiles.get(name)).read_text("utf-8"))


@functools.lru_cache(maxsize=1)
def _load_transducer(name: str) -> Transducer:
    return Transducer(SparkFiles.get(name))
