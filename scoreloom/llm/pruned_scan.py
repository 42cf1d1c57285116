"""Task-local top-k maximum inner product search over a block of vectors.

The pruning bounds follow Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval" (2017).
Vectors are scanned in descending order of norm, and a query terminates early once |q| |x| is below
its k-th best score. Both sides are rotated beforehand to concentrate the inner product in the
leading dimensions. The partial sum over those dimensions plus the product of the residual norms is
an upper bound on the score. Floating point is used only for pruning; scores are exact integers.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from scoreloom.llm.arrays import run_starts, expand_ranges

# Bounds are checked when the partial sums cover these fractions of the vectors' energy.
_ENERGY_FRACTIONS = (0.6, 0.9)

# Relative to |q| |x|, and well above the rounding error of a rotated inner product.
_TOLERANCE = 1e-9

# Scores that overflow int64 are clamped to plus or minus this value.
OVERFLOW_SENTINEL = 2**63 - 1

_QUERY_BATCH_SIZE = 256
_MAX_TILE_SIZE = 2048
_VALUES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class Rotation:
    """Leading right singular vectors and the dimension counts at which bounds are checked.

    The bounds hold for any orthonormal ``basis``; components outside its span count as residual.
    """

    basis: np.ndarray
    stops: tuple[int, ...]

    @classmethod
    def from_gram(cls, gram: np.ndarray) -> "Rotation":
        """Build a rotation from the Gram matrix X'X or its product with probe vectors.

        The singular vectors of X'X are the right singular vectors of X.
        """
        basis, energies, _ = np.linalg.svd(gram, full_matrices=False)
        stops = np.searchsorted(
            np.cumsum(energies), np.multiply(_ENERGY_FRACTIONS, energies.sum())
        )
        return cls(basis[:, : stops[-1] + 1], tuple(sorted({0, *(stops + 1).tolist()})))


class PreparedVectors:
    """Integer vectors with the norms, rotated slices and residual norms needed for pruning."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, rotation: Rotation):
        self.ids, self.values = ids, values
        self.lengths = np.linalg.norm(values, axis=1)
        projected = values @ rotation.basis
        residual_norms = np.linalg.norm(values - projected @ rotation.basis.T, axis=1)
        rotated = np.column_stack([projected, residual_norms])
        self.slices = [
            rotated[:, start:end].copy() for start, end in pairwise(rotation.stops)
        ]
        self.rests = [
            np.linalg.norm(rotated[:, end:], axis=1) for end in rotation.stops[1:]
        ]


class SearchHits(NamedTuple):
    """Parallel arrays of query row indices, matched item IDs and scores."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class TopKScanner:
    """Finds each query's top ``k`` items that meet its minimum score. Ties go to the smaller ID."""

    def __init__(
        self, queries: PreparedVectors, items: PreparedVectors, k: int, skip_own: bool
    ):
        self._queries = queries
        self._items = items
        self._k = k
        self._skip_own = skip_own
        self._longest_first = np.argsort(-items.lengths, kind="stable")
        self.n_scored = 0

    def run(self, min_scores: np.ndarray) -> SearchHits:
        min_scores = min_scores.astype(float)
        rows = np.arange(len(min_scores))
        batches = np.split(rows, rows[_QUERY_BATCH_SIZE::_QUERY_BATCH_SIZE])
        return SearchHits(
            *map(
                np.concatenate,
                zip(*(self._search(batch, min_scores) for batch in batches)),
            )
        )

    def _search(self, rows: np.ndarray, min_scores: np.ndarray) -> SearchHits:
        top_hits = SearchHits(*np.empty((3, 0), np.int64))
        # Start with small tiles, because nothing can be pruned until a query has k scores.
        start = 0
        tile_size = min(2 * self._k, _MAX_TILE_SIZE)
        while start < len(self._longest_first) and len(rows):
            tile = self._longest_first[start : start + tile_size]
            upper_bounds = self._queries.lengths[rows] * self._items.lengths[tile[0]]
            thresholds = min_scores[rows] - _TOLERANCE * upper_bounds
            rows = rows[upper_bounds >= thresholds]
            thresholds = thresholds[upper_bounds >= thresholds]
            tile_hits = self._score(
                *self._hopeful_pairs(rows, tile, thresholds), min_scores
            )
            top_hits = self._keep_best(
                SearchHits(*map(np.concatenate, zip(top_hits, tile_hits))), min_scores
            )
            start = start + tile_size
            tile_size = min(2 * tile_size, _MAX_TILE_SIZE)
        return top_hits

    def _hopeful_pairs(
        self, rows: np.ndarray, tile: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        queries, items = self._queries, self._items
        margins = np.repeat(-thresholds[:, None], len(tile), axis=1)
        is_candidate = np.ones(margins.shape, bool)
        for stage in range(len(queries.slices)):
            active_rows = is_candidate.any(axis=1)
            active_items = is_candidate.any(axis=0)
            rows, tile = rows[active_rows], tile[active_items]
            margins = margins[active_rows].compress(active_items, axis=1)
            margins += queries.slices[stage][rows] @ items.slices[stage][tile].T
            is_candidate = margins >= np.outer(
                -queries.rests[stage][rows], items.rests[stage][tile]
            )
        row_indices, item_indices = np.nonzero(is_candidate)
        return rows[row_indices], tile[item_indices]

    def _score(
        self, rows: np.ndarray, items: np.ndarray, min_scores: np.ndarray
    ) -> SearchHits:
        self.n_scored += len(rows)
        scores = np.empty(len(rows), np.int64)
        chunk_size = max(1, _VALUES_PER_CHUNK // self._items.values.shape[1])
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            left = self._queries.values[rows[chunk]]
            right = self._items.values[items[chunk]]
            scores[chunk] = np.einsum("ij,ij->i", left, right, dtype=np.int64)
        may_overflow = (
            self._queries.lengths[rows] * self._items.lengths[items]
            > OVERFLOW_SENTINEL / 2
        )
        for pair in np.flatnonzero(may_overflow):
            left = self._queries.values[rows[pair]]
            right = self._items.values[items[pair]]
            exact_score = left.astype(object) @ right.astype(object)
            scores[pair] = max(-OVERFLOW_SENTINEL, min(exact_score, OVERFLOW_SENTINEL))
        ids = self._items.ids[items]
        is_hit = (scores >= min_scores[rows]) & ~(
            self._skip_own & (ids == self._queries.ids[rows])
        )
        return SearchHits(rows[is_hit], ids[is_hit], scores[is_hit])

    def _keep_best(self, hits: SearchHits, min_scores: np.ndarray) -> SearchHits:
        """Return each query's top k hits and raise ``min_scores`` in place to the k-th score."""
        order = np.lexsort((hits.ids, -hits.scores, hits.rows))
        ranks = expand_ranges(
            0, np.diff(run_starts(hits.rows[order]), append=len(order))
        )
        kth_indices = order[ranks == self._k - 1]
        min_scores[hits.rows[kth_indices]] = hits.scores[kth_indices]
        return SearchHits(*(column[order[ranks < self._k]] for column in hits))
