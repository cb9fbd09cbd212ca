"""A BPE model with an end-of-word suffix: pre-tokenization, merging and decoding."""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from lakeweir.llm import arrays

SHORT_WORD_BYTES = 64

# Latin, Cyrillic, common punctuation and the older CJK ideographs. These are unchanged by NFC and
# have the same case mapping and character class in every Unicode version.
STABLE_UNICODE_RANGES = [
    (0x00, 0x1B),
    (0x20, 0x2FF),
    (0x400, 0x482),
    (0x2010, 0x2027),
    (0x4E00, 0x9FA5),
]

_UNSTABLE_CHAR_PATTERN = re.compile(
    f"[^{''.join(f'{chr(a)}-{chr(b)}' for a, b in STABLE_UNICODE_RANGES)}]"
)
_NORMALIZER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onward, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class WordModel:
    """A tokenizer that lowercases text, splits it into words by regex and applies byte-level BPE."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        pattern = _extract_word_pattern(config)
        vocabulary = model["vocab"]
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word = regex.compile(pattern)
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

        extra_code_points = iter(range(0x100, 0x200))
        alphabet = [
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        ]
        self._inner = np.array([vocabulary[char] for char in alphabet])
        self._final = np.array(
            [vocabulary[char + model["end_of_word_suffix"]] for char in alphabet]
        )

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self.special).items()
        }
        self._names = pa.array(
            [id_to_token.get(i, "") for i in range(max(id_to_token) + 1)]
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._rank_of = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self._pairs = pd.Index([a << 32 | b for a, b in self._rank_of], dtype=np.int64)
        self._ranks = np.array([*self._rank_of.values(), len(merges)])
        self._merged = np.array([vocabulary[a + b] for a, b in merges])

    def words(self, text: str) -> list[str]:
        """Split text into normalized words, leaving special tokens unchanged.

        Unicode tables differ between libraries, so segments with characters outside
        :data:`STABLE_UNICODE_RANGES` are delegated to ``tokenizers``.
        """
        words = []
        for segment in self._at_special.split(text):
            if segment in self.special:
                words.append(segment)
            elif _UNSTABLE_CHAR_PATTERN.search(segment):
                normalized = self._normalizer.normalize_str(segment)
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
            else:
                words += self._word.findall(segment.lower())
        return words

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode non-empty words as token ids by repeatedly merging the leftmost lowest-rank pair.

        Short words with the same number of symbols are vectorized as the rows of a matrix.
        """
        data, offsets = arrays.get_bytes_and_offsets(words)
        lengths = np.diff(offsets)
        symbols = self._inner[data]
        symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        counts = lengths.copy()
        for word in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            ids = self._merge_long(symbols[offsets[word] : offsets[word + 1]].tolist())
            symbols[offsets[word] : offsets[word] + len(ids)], counts[word] = ids, len(
                ids
            )

        max_width = min(lengths.max(initial=0), SHORT_WORD_BYTES)
        rows = np.empty(0, np.int64)
        matrix = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            rows = np.append(rows, new_rows)
            matrix = np.vstack([matrix, symbols[offsets[new_rows, None] + columns]])
            has_merge, merged = self._merge_once(matrix)
            symbols[offsets[rows[~has_merge], None] + columns] = matrix[~has_merge]
            counts[rows[~has_merge]] = width
            rows, matrix = rows[has_merge], merged
        for token, token_id in self.special.items():
            special_rows = pc.indices_nonzero(pc.equal(words, token)).to_numpy()
            symbols[offsets[special_rows]], counts[special_rows] = token_id, 1
        ids = symbols[arrays.concat_ranges(offsets[:-1], counts)].astype(arrays.TOKEN)
        return arrays.to_binary_array(ids, arrays.lengths_to_offsets(counts))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row to space-separated tokens, skipping ids beyond the vocabulary."""
        tokens, offsets = arrays.get_tokens_and_offsets(ids)
        if not (in_vocab := tokens < len(self._names)).all():
            tokens = tokens[in_vocab]
            offsets = arrays.lengths_to_offsets(in_vocab)[offsets]
        return pc.binary_join(
            arrays.to_list_array(self._names.take(tokens), offsets), " "
        )

    def _merge_once(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the rows with a mergeable pair, and those rows after one merge."""
        pairs = matrix[:, :-1] << 32 | matrix[:, 1:]
        ranks = np.full(matrix.shape, len(self._merged))
        ranks[:, :-1] = self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )
        merge_pos = ranks.argmin(axis=1, keepdims=True)
        min_ranks = np.take_along_axis(ranks, merge_pos, axis=1)
        has_merge = min_ranks[:, 0] < len(self._merged)
        matrix = matrix[has_merge]
        merge_pos = merge_pos[has_merge]
        merged = np.where(
            np.arange(pairs.shape[1]) < merge_pos, matrix[:, :-1], matrix[:, 1:]
        )
        merged[np.arange(len(merged)), merge_pos[:, 0]] = self._merged[
            min_ranks[has_merge, 0]
        ]
        return has_merge, merged

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        """Apply BPE merges to a long word in O(n log n), using a linked list and a heap."""
        symbols = [None, *symbols, None]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int]] = []

        def get_pair_rank(pos: int) -> int | None:
            return self._rank_of.get((symbols[pos], symbols[next_pos[pos]]))

        def push_candidate(pos: int) -> None:
            if (rank := get_pair_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(len(symbols) - 1):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol is not None]


def _extract_word_pattern(config: dict) -> str:
    """Return the pre-tokenizer's word regex. Raise ``ValueError`` for unsupported tokenizers."""
    match config:
        case {
            "normalizer": {"normalizers": steps},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {
                "type": "BPE",
                "dropout": None,
                "end_of_word_suffix": str(),
            } as model,
            "decoder": None,
        } if steps == _NORMALIZER and not regex.search(pattern, " "):
            if not model.get("continuing_subword_prefix") and not model.get(
                "ignore_merges"
            ):
                return pattern
    raise ValueError("not a lower-casing byte-level BPE tokenizer with word ends")
