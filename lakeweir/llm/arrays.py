"""Ragged arrays stored as flat values and offsets: row n spans ``offsets[n]:offsets[n + 1]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Token ids are serialized to binary as little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its row offsets."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets_buf, data_buf = values.buffers()
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(offsets_buf, np.int64 if is_large else np.int32, count)[
        values.offset :
    ]
    data = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each row's values."""
    offsets_buf = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets_buf, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_tokens_and_offsets(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids in a binary array, and their row offsets."""
    data, byte_offsets = get_bytes_and_offsets(ids)
    return data.view(TOKEN), byte_offsets // TOKEN.itemsize


def concat_binary_parts(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each row's consecutive parts into a single binary value."""
    data, part_offsets = get_bytes_and_offsets(parts)
    return to_binary_array(data, part_offsets[offsets])


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_values_and_offsets(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list array, and their row offsets."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(
        pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return 64-bit word hashes and row offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).cast(pa.large_binary()).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return (
        hashes[encoded.indices.to_numpy()],
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )
