"""Executor-side nearest-neighbour search over a codebook, with candidates cached per grid cell.

A coarse grid partitions the space into cells. If an entry's minimum distance to a cell exceeds
another entry's maximum distance to it, the first cannot be nearest to any point in that cell and is
pruned. The remaining candidates are computed once per cell and cached by the cell's hash, and each
point is compared only with those. All arithmetic uses integers, so the result is exact.
"""

import numpy as np

from scoreloom.llm.arrays import run_starts
from scoreloom.llm.vectors import max_abs_value, widen_to_fit

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VALUES_PER_CHUNK = 1 << 18


def choose_cell_bits(entries: np.ndarray) -> int:
    """Return log2 of a cell width within the entries' mean std dev; wider cells prune little."""
    return max(0, int(entries.astype(float).std(axis=0).mean()).bit_length() - 1)


class CellCache:
    """A cache of nearest-neighbour candidates in ``entries`` for cells ``2 ** cell_bits`` wide.

    The cache is fixed-size and direct-mapped: a new cell evicts whichever cell occupies its hash
    slot. Hits are verified against the cell's coordinates, so collisions only affect performance.
    """

    def __init__(self, entries: np.ndarray, cell_bits: int, max_bytes: int = 2 << 20):
        self._entries = entries
        self._cell_bits = cell_bits
        n_entries, n_dims = entries.shape
        n_slots = max(1, max_bytes // (8 * n_dims + n_entries))
        self._cells = np.zeros((n_slots, n_dims), np.int64)
        self._candidates = np.zeros((n_slots, n_entries), bool)
        self.n_boxes = self.n_distances = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry index (the first on ties) and its squared distance."""
        chunk_size = max(1, _VALUES_PER_CHUNK // self._entries.size)
        results = [
            self._nearest(points[start : start + chunk_size])
            for start in range(0, len(points), chunk_size)
        ]
        indices, distances = zip(*results)
        return np.concatenate(indices), np.concatenate(distances)

    def _nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        max_diff = (
            max_abs_value(points)
            + max_abs_value(self._entries)
            + (1 << self._cell_bits)
        )
        distance_bound = points.shape[1] * max_diff**2
        entries = widen_to_fit(self._entries, distance_bound)
        entries = entries.astype(np.int32) if distance_bound < 2**31 else entries
        candidates = self._look_up(points >> self._cell_bits, entries)
        point_indices, entry_indices = np.divmod(
            np.flatnonzero(candidates), len(entries)
        )
        self.n_distances += len(point_indices)
        diffs = points.astype(entries.dtype).take(point_indices, 0) - entries.take(
            entry_indices, 0
        )
        distances = np.einsum("ij,ij->i", diffs, diffs)
        min_distances = np.minimum.reduceat(distances, run_starts(point_indices))
        best = np.flatnonzero(distances == min_distances[point_indices])
        return entry_indices[best[run_starts(point_indices[best])]], min_distances

    def _look_up(self, cells: np.ndarray, entries: np.ndarray) -> np.ndarray:
        slots = (_hash_cells(cells) % np.uint64(len(self._cells))).astype(np.intp)
        # Every cell has at least one candidate, so a slot with none is empty.
        is_hit = self._candidates.take(slots, 0).any(axis=1) & self._holds(slots, cells)
        missed_slots, first_indices = np.unique(slots[~is_hit], return_index=True)
        self._cells[missed_slots] = cells[~is_hit][first_indices]
        self._candidates[missed_slots] = self._undominated(
            self._cells.take(missed_slots, 0), entries
        )
        candidates = self._candidates.take(slots, 0)
        is_uncached = ~self._holds(slots, cells)
        candidates[is_uncached] = self._undominated(cells[is_uncached], entries)
        return candidates

    def _holds(self, slots: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return (self._cells.take(slots, 0) == cells).all(axis=1)

    def _undominated(self, cells: np.ndarray, entries: np.ndarray) -> np.ndarray:
        self.n_boxes += len(cells)
        min_distances, max_distances = np.zeros(
            (2, len(entries), len(cells)), entries.dtype
        )
        corners = (cells << self._cell_bits).T.astype(entries.dtype, order="C")
        for lower_bounds, coordinates in zip(corners, entries.T):
            below = lower_bounds - coordinates[:, None]
            above = 1 - (1 << self._cell_bits) - below
            min_distances += np.maximum(np.maximum(below, above), 0) ** 2
            max_distances += np.minimum(below, above) ** 2
        return (min_distances <= max_distances.min(axis=0)).T


def _hash_cells(cells: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(cells), np.uint64)
    for coordinates in cells.T.view(np.uint64):
        hashes = (hashes + coordinates) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes
