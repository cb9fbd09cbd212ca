"""Re-Pair compression: encode token ids as a grammar in which each rule expands to a symbol pair.

Based on Larsson and Moffat, "Offline Dictionary-Based Compression" (DCC 1999), but replaces many
pairs in each pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lakeweir.llm.arrays import TOKEN, lengths_to_offsets, run_start_mask

# Storing a rule costs slightly more than two symbols, and each use saves one.
_MIN_PAIR_COUNT = 3
_MIN_SAVING_PER_PASS = 0.02


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence. Symbols below ``terminals`` are ids; ``terminals + n`` is rule n.

    Each rule expands to its ``left`` symbol followed by its ``right`` symbol. ``lengths`` holds the
    number of ids in each rule's full expansion.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)`` without expanding symbols outside that range."""
        start = max(start, 0)
        stop = len(self) if stop is None else min(stop, len(self))
        ids = np.empty(max(stop - start, 0), TOKEN)
        first = np.searchsorted(self._bounds, start, "right") - 1
        last = np.searchsorted(self._bounds, stop)
        symbols = self.sequence[first:last]
        offsets = self._bounds[first:last] - start
        while len(symbols):
            if len(ids) < len(self):
                in_range = (offsets < len(ids)) & (offsets + self._sizes[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_terminal = symbols < self.terminals
            terminal_idx = np.flatnonzero(is_terminal)
            rule_idx = np.flatnonzero(~is_terminal)
            ids[offsets[terminal_idx]] = symbols[terminal_idx]
            rules = symbols[rule_idx] - self.terminals
            offsets = offsets[rule_idx]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            offsets = np.concatenate([offsets, offsets + self._sizes[left]])
        return ids

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _bounds(self) -> np.ndarray:
        return lengths_to_offsets(self._sizes[self.sequence])


def compress(ids: np.ndarray) -> Grammar:
    """Repeatedly replace frequent pairs with new symbols until a pass yields negligible savings."""
    sequence = ids.astype(np.int32)
    num_terminals = int(sequence.max(initial=0)) + 1
    sizes = np.ones(num_terminals, np.int64)
    left = right = sequence[:0]
    while len(sequence) >= 2 * _MIN_PAIR_COUNT:
        positions, rules = _select_replacements(sequence, len(sizes))
        position_by_rule = np.empty(rules.max(initial=-1) + 1, np.int64)
        position_by_rule[rules] = positions
        new_left = sequence[position_by_rule]
        new_right = sequence[position_by_rule + 1]
        sequence[positions] = len(sizes) + rules
        sequence = np.delete(sequence, positions + 1)
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        sizes = np.append(sizes, sizes[new_left] + sizes[new_right])
        if len(positions) < _MIN_SAVING_PER_PASS * len(sequence):
            break
    return Grammar(num_terminals, left, right, sizes[num_terminals:], sequence)


def _select_replacements(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the pairs to replace in one pass and their zero-based new rule ids.

    When two pairs overlap, the more frequent one takes precedence, as in sequential replacement.
    """
    positions, counts = _find_frequent_pairs(sequence, num_symbols)
    pair_ranks = np.empty(len(counts), np.int32)
    pair_ranks[np.argsort(counts, kind="stable")] = 1 + np.arange(len(counts))
    padded_ranks = np.zeros(len(sequence) + 1, np.int32)
    ranks = padded_ranks[1:-1]
    ranks[positions] = np.repeat(pair_ranks, counts)

    # In a run of identical symbols a pair overlaps itself, so skip every second occurrence.
    equals_next = sequence[:-1] == sequence[1:]
    overlaps = 1 + np.flatnonzero(equals_next[:-1] & equals_next[1:])
    first_overlap = np.maximum.accumulate(
        np.where(np.diff(overlaps, prepend=-1) > 1, overlaps, 0)
    )
    ranks[overlaps[(overlaps - first_overlap) % 2 == 0]] = 0

    candidates = np.flatnonzero(
        (ranks > padded_ranks[:-2]) & (ranks > padded_ranks[2:])
    )
    candidate_ranks = ranks[candidates]
    is_frequent = np.bincount(candidate_ranks) >= _MIN_PAIR_COUNT
    selected = np.flatnonzero(is_frequent[candidate_ranks])
    return candidates[selected], (np.cumsum(is_frequent) - 1)[candidate_ranks[selected]]


def _find_frequent_pairs(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions (grouped by pair) and counts of pairs frequent enough to form a rule."""
    pairs = np.multiply(sequence[:-1], num_symbols, dtype=np.int64)
    pairs += sequence[1:]
    positions = _sort_with_indices(pairs, num_symbols * num_symbols)
    meets_min_count = pairs[: 1 - _MIN_PAIR_COUNT] == pairs[_MIN_PAIR_COUNT - 1 :]
    is_frequent = np.zeros(len(pairs), bool)
    for shift in range(_MIN_PAIR_COUNT):
        is_frequent[shift : shift + len(meets_min_count)] |= meets_min_count
    frequent_idx = np.flatnonzero(is_frequent)
    run_starts = np.flatnonzero(run_start_mask(pairs)[frequent_idx])
    return positions[frequent_idx], np.diff(run_starts, append=len(frequent_idx))


def _sort_with_indices(values: np.ndarray, upper_bound: int) -> np.ndarray:
    """Sort ``values``, all less than ``upper_bound``, in place and return their original indices.

    Packing each value and its index into one integer sorts several times faster than ``argsort``.
    """
    index_bits = len(values).bit_length()
    if upper_bound.bit_length() + index_bits > 63:
        indices = np.argsort(values)
        values.sort()
        return indices
    indices = np.arange(len(values))
    values <<= index_bits
    values |= indices
    values.sort()
    np.bitwise_and(values, (1 << index_bits) - 1, out=indices)
    values >>= index_bits
    return indices
