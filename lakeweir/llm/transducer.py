"""A minimal acyclic transducer that maps words to token ids, stored in a memory-mapped file.

Each arc consumes one byte and may emit ids. An id is emitted on the earliest arc where it is common
to all words through that arc. Equivalent states are then merged, so words share suffixes as well as
prefixes. See Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers"
(CIAA 2000).

The file consists of little-endian unsigned 32-bit integers, in this order: the start state, the
number of arcs, the sorted arc keys (state and label), the target states, the output offsets and
the outputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from lakeweir.llm import arrays

# End-of-word label. Its arc leads to the final state, the only one with no outgoing arcs.
_END_LABEL = 256
_NUM_LABELS = 257


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a lexicon of short words into a serialized transducer."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[tuple, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(entries, key=lambda entry: entry[0][depth]):
            group = list(group)
            prefix = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            target = (
                0 if label == _END_LABEL else build_state(group, depth + 1, len(prefix))
            )
            arcs.append((label, target, prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(((*word, _END_LABEL), tuple(ids)) for word, ids in lexicon.items()), 0, 0
    )
    keys = [
        state * _NUM_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    offsets = arrays.lengths_to_offsets(list(map(len, outputs))).tolist()
    data = chain(
        (start, len(keys)), keys, targets, offsets, chain.from_iterable(outputs)
    )
    return np.fromiter(data, arrays.TOKEN).tobytes()


class Transducer:
    """A compiled transducer, memory-mapped read-only so all tasks on a machine share its pages."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, arrays.TOKEN, "r"))
        self.start, n_arcs = data[:2].tolist()
        sections = np.split(data[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1])
        self.keys, self.targets, self.output_bounds, self.outputs = sections

    @property
    def states(self) -> int:
        """The number of states. The start state is created last, so it has the highest id."""
        return self.start + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the words found in the lexicon, and their token ids.

        The lookup is vectorized: each step advances all words by one byte.
        """
        data, offsets = arrays.get_bytes_and_offsets(words)
        labels = np.insert(data.astype(arrays.TOKEN), offsets[1:], _END_LABEL)
        offsets = offsets + np.arange(len(offsets))
        matched_arcs = np.full(len(labels), -1)

        positions = offsets[:-1] if len(self.keys) else offsets[:0]
        states = np.full(len(positions), self.start, arrays.TOKEN)
        while len(positions):
            label = labels[positions]
            keys = states * _NUM_LABELS + label
            arcs = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
            exists = self.keys[arcs] == keys
            matched_arcs[positions] = np.where(exists, arcs, -1)
            active = np.flatnonzero(exists & (label != _END_LABEL))
            positions = positions[active] + 1
            states = self.targets[arcs[active]]

        found = matched_arcs[offsets[1:] - 1] >= 0
        path = matched_arcs[np.repeat(found, np.diff(offsets))]
        starts = self.output_bounds[path].astype(np.int64)
        lengths = self.output_bounds[path + 1] - starts
        id_offsets = arrays.lengths_to_offsets(lengths)[
            arrays.lengths_to_offsets(np.diff(offsets)[found])
        ]
        return found, arrays.to_binary_array(
            self.outputs[arrays.concat_ranges(starts, lengths)], id_offsets
        )
