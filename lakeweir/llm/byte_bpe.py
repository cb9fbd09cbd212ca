"""Byte-level BPE using the ``tokenizers`` library, with a cache for frequent words."""

from __future__ import annotations

import functools
import json
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from lakeweir.llm import arrays
from lakeweir.llm.tasks import map_arrow_chunks, sanitize_text
from lakeweir.llm.vocabularies import read_tokenizer_json

# Each entry takes about 170 bytes, and every Python worker on an executor has its own cache.
_WORD_CACHE_SIZE = 150_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 64
_UNSUPPORTED_BPE_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "dropout",
)


class ByteBpe:
    """A byte-level BPE tokenizer whose definition is broadcast to the executors.

    Output matches ``encode(text, add_special_tokens=False)`` followed by ``end_id``, the
    end-of-document token. Null text is treated as empty and yields only ``end_id``.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int = 0):
        definition = read_tokenizer_json(spark, path)
        _validate_tokenizer(json.loads(definition))
        self.definition = spark.sparkContext.broadcast(definition)
        self.end_id = end_id

    def ids(self, text: Column | str) -> Column:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        return map_arrow_chunks(self.encode, "binary", sanitize_text(text))

    def length(self, text: Column | str) -> Column:
        """Return each text's token count, including the end token."""

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.diff(arrays.get_tokens_and_offsets(self.encode(texts))[1])
            )

        return map_arrow_chunks(count_tokens, "bigint", sanitize_text(text))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Tokenize an Arrow array inside a Spark task, in the same format as :meth:`ids`."""
        eos = np.array(self.end_id, arrays.TOKEN).tobytes()
        return pc.binary_join_element_wise(
            _get_encoder(self.definition.value).encode(texts), eos, b""
        )


class _WordEncoder:
    """Splits text into words at guaranteed token boundaries and caches their token ids.

    Most distinct words occur only once, so only words repeated within a single call are cached.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut_between = _build_safe_split_table(config).ravel()
        self.token_bytes = _token_byte_lengths(config)
        # Only rare words reach the tokenizer, so its built-in cache would just add overhead.
        self.tokenizer.model._resize_cache(0)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.get_bytes_and_offsets(texts)
        is_boundary = self._may_cut(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        is_repeated = np.bincount(words.indices.to_numpy()) > 1
        ids = self._ids_of(words.dictionary, is_repeated).take(words.indices)
        return arrays.concat_binary_parts(ids, np.searchsorted(word_offsets, offsets))

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points, covering byte offsets 0 through ``len(data)``."""
        can_split = np.zeros(len(data) + 1, bool)
        can_split[1:-1] = self.cut_between.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return can_split

    def _ids_of(self, words: pa.Array, is_repeated: np.ndarray) -> pa.Array:
        keys = words.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self.known.get, keys)), pa.binary())
        is_miss = ids.is_null().to_numpy(zero_copy_only=False)
        new_ids = self._ask_library(words.filter(is_miss))
        if len(self.known) < _WORD_CACHE_SIZE:
            entries = zip(
                keys[is_miss & is_repeated],
                new_ids.filter(is_repeated[is_miss]).to_pylist(),
            )
            self.known.update(
                pair for pair in entries if len(pair[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        return pc.replace_with_mask(ids, is_miss, new_ids)

    def _ask_library(self, words: pa.Array) -> pa.Array:
        """Tokenize in chunks to avoid slow per-word calls, then map ids to words by byte offset."""
        data, offsets = arrays.get_bytes_and_offsets(words)
        ends_chunk = ~self._may_cut(data)[offsets]
        ends_chunk[::_WORDS_PER_CALL] = True
        ids = array("I")
        for chunk in (
            arrays.to_binary_array(data, offsets[ends_chunk])
            .cast(pa.string())
            .to_pylist()
        ):
            ids.fromlist(
                self.tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[
                    0
                ].ids
            )
        tokens = np.array(ids, arrays.TOKEN)
        token_starts = arrays.lengths_to_offsets(self.token_bytes[tokens])
        return arrays.to_binary_array(tokens, np.searchsorted(token_starts, offsets))


_get_encoder = functools.lru_cache(maxsize=1)(_WordEncoder)


def _token_byte_lengths(definition: dict) -> np.ndarray:
    """Return token lengths in bytes, indexed by id. Each vocabulary character is one byte."""
    sizes = {
        token_id: len(token) for token, token_id in definition["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode())
        for token in definition["added_tokens"]
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _validate_tokenizer(definition: dict) -> None:
    """Raise ``ValueError`` if safe split points cannot be determined for the tokenizer."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or any(map(definition["model"].get, _UNSUPPORTED_BPE_OPTIONS))
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError("not a plain byte-level BPE tokenizer")


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of byte pairs that can be split without changing the tokenization."""
    safe = np.zeros((256, 256), bool)
    # The final UTF-8 byte of every Unicode whitespace character; the highest is U+3000.
    space_end_bytes = {
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    }
    safe[np.ix_(sorted(set(range(256)) - space_end_bytes), list(b" \n"))] = True
    safe[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in definition["added_tokens"]:
        content = list(token["content"].encode())
        safe[content[:-1], content[1:]] = False
    return safe
