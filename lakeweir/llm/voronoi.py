"""Voronoi partitioning for the Jaccard similarity join within a single task.

Jaccard distance is a metric, and two sets match if their distance is at most a threshold,
``reach``. Pivots partition a region into Voronoi cells. If x matches a member of pivot p's cell,
the triangle inequality puts x at most ``2 * reach`` further from p than from its own nearest pivot.
Replicating the sets in that window into the cell puts every matching pair in at least one cell, so
cells can be joined independently. Compare Jacox and Samet, "Metric Space Similarity Joins"
(TODS 2008).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lakeweir.llm.arrays import offsets_to_row_indices, get_values_and_offsets

PIVOTS = 16

# Sets further than this from every pivot share an outer cell. Their distances to all pivots are
# nearly equal, so they would otherwise be in every window.
_CELL_RADIUS = 0.5
# Widens windows to absorb floating-point error. The match test itself uses integer arithmetic.
_EPSILON = 1e-9


class BitmapSets:
    """Non-empty sets, stored as bitmaps over the elements that occur in at least two sets."""

    def __init__(self, elements: pa.ChunkedArray | pa.Array, threshold_percent: int):
        values, offsets = get_values_and_offsets(elements)
        _, element_ids, frequencies = np.unique(
            values, return_inverse=True, return_counts=True
        )
        shared = np.flatnonzero(frequencies[element_ids] > 1)
        word, bit = np.divmod((np.cumsum(frequencies > 1) - 1)[element_ids[shared]], 64)
        self.bitmaps = np.zeros((len(elements), word.max(initial=0) + 1), np.uint64)
        np.bitwise_or.at(
            self.bitmaps,
            (offsets_to_row_indices(offsets)[shared], word),
            1 << bit.astype(np.uint64),
        )
        self.sizes = np.diff(offsets)
        self.percent = threshold_percent
        self.reach = 1 - threshold_percent / 100

    def compare(
        self, pivots: np.ndarray, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard similarity and match flag of each pivot against each other member."""
        bitmaps = self.bitmaps[members]
        counts = [
            np.bitwise_count(bitmaps & self.bitmaps[pivot]).sum(axis=1)
            for pivot in pivots
        ]
        intersection = np.array(counts, np.int64)
        union = self.sizes[pivots, None] + self.sizes[members] - intersection
        return intersection / union, 100 * intersection >= self.percent * union


def split(
    sets: BitmapSets, region: np.ndarray, n_pivots: int, labels: np.ndarray
) -> list[np.ndarray]:
    """Compare a region with its first ``n_pivots`` members and partition the rest into cells.

    ``labels`` holds each set's connected component and is updated in place with the matches found.
    """
    similarities, matches = sets.compare(region[:n_pivots], region)
    for pivot, is_match in zip(region, matches):
        matched_labels = labels[np.append(region[is_match], pivot)]
        if matched_labels.min() < matched_labels.max():
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return _cells(region, 1 - similarities, sets.reach)


def join_region(sets: BitmapSets, labels: np.ndarray) -> None:
    """Merge component ``labels`` in place until every matching pair of sets shares a label."""
    regions = [np.random.default_rng(0).permutation(len(labels))]
    while regions:
        region = regions.pop()
        _, components, sizes = np.unique(
            labels[region], return_inverse=True, return_counts=True
        )
        if len(sizes) < 2:
            continue
        # Pivots are removed from the region, so picking them from the smallest components first
        # quickly leaves a single component, which needs no more comparisons.
        region = region[np.argsort(sizes[components], kind="stable")]
        regions += _choose_cheaper_partitioning(
            split(sets, region, PIVOTS, labels), region[PIVOTS:]
        )


def find_region_pairs(
    sets: BitmapSets,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all matching pairs and their similarity. Overlapping windows can cause duplicates."""
    regions = [np.random.default_rng(0).permutation(len(sets.sizes))]
    while regions:
        region = regions.pop()
        similarities, matches = sets.compare(region[:PIVOTS], region)
        pivot, member = np.nonzero(np.triu(matches, 1))
        yield region[pivot], region[member], similarities[pivot, member]
        cells = _choose_cheaper_partitioning(
            _cells(region, 1 - similarities, sets.reach), region[PIVOTS:]
        )
        regions += [cell for cell in cells if len(cell) > 1]


def _cells(
    region: np.ndarray, distances: np.ndarray, max_distance: float
) -> list[np.ndarray]:
    """Partition a region into cells. Its first members are pivots, one per row of ``distances``.

    A pivot close to an earlier one gets no cell, as their cells would lie in each other's windows.
    """
    n_pivots = len(distances)
    if len(region) == n_pivots:
        return []
    centers: list[int] = []
    for pivot in range(n_pivots):
        if (distances[centers, pivot] > 2 * max_distance).all():
            centers.append(pivot)
    non_pivots, distances = region[n_pivots:], distances[centers, n_pivots:]
    nearest_distance = distances.min(axis=0)
    cell_ids = np.where(
        nearest_distance <= _CELL_RADIUS, distances.argmin(axis=0), len(centers)
    )
    window = (
        np.minimum(nearest_distance + 2 * max_distance, _CELL_RADIUS + max_distance)
        + _EPSILON
    )
    # A pair spanning two cells is needed in only one, so replicate sets into the earlier cell.
    masks = [
        (cell_ids == i) | (cell_ids > i) & (row <= window)
        for i, row in enumerate(distances)
    ]
    return [non_pivots[mask] for mask in (*masks, cell_ids == len(centers))]


def _choose_cheaper_partitioning(
    cells: list[np.ndarray], region: np.ndarray
) -> list[np.ndarray]:
    """Return the cells if they reduce the number of candidate pairs, otherwise the whole region."""
    return (
        cells if sum(len(cell) ** 2 for cell in cells) < len(region) ** 2 else [region]
    )
