"""Compute the set of word shingles of a text as sorted 64-bit hashes.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
width produces a single shingle of all its words, and a text with no words produces none.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from lakeweir.llm import arrays
from lakeweir.llm.tasks import map_arrow_chunks, sanitize_text

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_SET_DDL = (
    "struct<n_shingles: bigint, fingerprint: binary, shingles: array<bigint>>"
)


def shingle_set(text: Column | str, width: int, share: float = 1.0) -> Column:
    """Return a struct of the shingle set's size, 128-bit ``fingerprint`` and ``shingles``.

    If ``share`` is below 1, ``shingles`` only includes that fraction of the hash range. Sampling is
    consistent: a sampled shingle is included for every text that contains it.
    """
    return map_arrow_chunks(
        partial(_compute_shingle_sets, width=width, share=share),
        _SHINGLE_SET_DDL,
        sanitize_text(text),
    )


def _compute_shingle_sets(texts: pa.Array, *, width: int, share: float) -> pa.Array:
    word_hashes, offsets = arrays.hash_words(texts)
    n_words = np.diff(offsets)
    # Zero-pad between texts so that a short text still fills one shingle.
    padded = np.zeros(len(word_hashes) + width * len(texts), np.uint64)
    starts = offsets[:-1] + width * np.arange(len(texts))
    padded[arrays.concat_ranges(starts, n_words)] = word_hashes
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + padded[
            i : i + len(hashes)
        ]

    counts = np.maximum(n_words - width + 1, n_words > 0)
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    sizes, fingerprints, samples = [], [], []
    for start, count in zip(starts.tolist(), counts.tolist()):
        sorted_hashes = np.sort(hashes[start : start + count])
        distinct = sorted_hashes[arrays.run_start_mask(sorted_hashes)]
        sizes.append(len(distinct))
        fingerprints.append(xxhash.xxh3_128_digest(distinct.tobytes()))
        samples.append(distinct[: distinct.searchsorted(max_hash, "right")])
    offsets = arrays.lengths_to_offsets(list(map(len, samples)))
    shingles = arrays.to_list_array(np.concatenate(samples).view(np.int64), offsets)
    names = ["n_shingles", "fingerprint", "shingles"]
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.array(fingerprints), shingles], names
    )
