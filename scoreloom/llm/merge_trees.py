"""The byte-pair encoding (BPE) merge loop, implemented with segment trees.

Leaf i of a piece's tree stores ``rank * width + i`` for the pair starting at symbol i, and each
internal node stores the minimum of its children, so the root identifies the leftmost pair with the
lowest rank. A merge updates three leaves in O(log n) each, so n symbols take O(n log n).
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from scoreloom.llm.arrays import lengths_to_offsets, expand_ranges

# Sentinel id for a symbol merged into its left neighbour, and for the padding after a piece.
_REMOVED = -1

# Below this batch size, NumPy's per-call overhead outweighs the gain from vectorization.
_MIN_VECTORIZED_PIECES = 24


class MergeTable:
    """A vocabulary's merge rules as (left id, right id, merged id), ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self.merged_ids = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        self.no_rank = len(merges)
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._sorted_ranks = np.argsort(pairs, kind="stable")
        self._sorted_pairs = pairs[self._sorted_ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair of ids, or ``no_rank`` if the pair has no merge rule."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[indices] == pairs,
            self._sorted_ranks[indices],
            self.no_rank,
        )

    def rank(self, left: int, right: int) -> int:
        return self._rank_by_pair.get(left << 32 | right, self.no_rank)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._sorted_pairs.tolist(), self._sorted_ranks.tolist()))


def merge_pieces(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges within each concatenated piece. Return the remaining ids and piece offsets."""
    offsets = lengths_to_offsets(lengths)
    merged = symbols.astype(np.int64)
    heights = np.frexp(np.maximum(lengths - 1, 1))[1]
    for height in np.unique(heights).tolist():
        piece_indices = np.flatnonzero(heights == height)
        positions = expand_ranges(offsets[piece_indices], lengths[piece_indices])
        is_symbol = np.arange((1 << height) + 1) < lengths[piece_indices, None]
        padded = np.full(is_symbol.shape, _REMOVED, np.int64)
        padded[is_symbol] = merged[positions]
        if len(piece_indices) >= _MIN_VECTORIZED_PIECES:
            merge_vectorized(padded, table)
        else:
            padded[:] = [merge_single_piece(piece, table) for piece in padded]
        merged[positions] = padded[is_symbol]
    keep_mask = merged != _REMOVED
    return merged[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _build_trees(pieces: np.ndarray, table: MergeTable) -> np.ndarray:
    """Build one segment tree per row. Node 1 is the root; node i has children 2i and 2i + 1."""
    width = pieces.shape[1] - 1
    trees = np.zeros((len(pieces), 2 * width), np.int64)
    trees[:, width:] = table.ranks(pieces[:, :-1], pieces[:, 1:]) * width + np.arange(
        width
    )
    level_size = width
    while level_size := level_size // 2:
        children = trees[:, 2 * level_size : 4 * level_size]
        trees[:, level_size : 2 * level_size] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )
    return trees


def merge_single_piece(piece: np.ndarray, table: MergeTable) -> list[int]:
    """Apply merges to one piece padded to a power of two plus one, preserving symbol positions."""
    ids, width = piece.tolist(), len(piece) - 1
    tree = _build_trees(piece[None], table)[0].tolist()
    next_pos = list(range(1, width + 2))
    prev_pos = list(range(-1, width))

    def set_rank(position: int, rank: int) -> None:
        node = width + position
        key = rank * width + position
        while node and tree[node] != key:
            tree[node] = key
            key = min(key, tree[node ^ 1])
            node >>= 1

    while tree[1] < table.no_rank * width:
        rank, left = divmod(tree[1], width)
        right = next_pos[left]
        before, after = prev_pos[left], next_pos[right]
        ids[left], ids[right] = int(table.merged_ids[rank]), _REMOVED
        next_pos[left], prev_pos[after] = after, left
        set_rank(right, table.no_rank)
        set_rank(left, table.rank(ids[left], ids[after]))
        if before >= 0:
            set_rank(before, table.rank(ids[before], ids[left]))
    return ids


def merge_vectorized(ids: np.ndarray, table: MergeTable) -> None:
    """Apply merges to all rows of a matrix in place; a vectorized ``merge_single_piece``."""
    width = ids.shape[1] - 1
    nodes = _build_trees(ids, table).ravel()
    next_pos = np.tile(np.arange(1, width + 2), (len(ids), 1))
    prev_pos = next_pos - 2

    def set_ranks(
        rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        tree_offsets = rows * 2 * width
        node = width + positions
        keys = ranks * width + positions
        for _ in range(width.bit_length()):
            nodes[tree_offsets + node] = keys
            keys = np.minimum(keys, nodes[tree_offsets + (node ^ 1)])
            node >>= 1

    roots = nodes[1 :: 2 * width]
    rows = np.arange(len(ids))
    while len(rows := rows[roots[rows] < table.no_rank * width]):
        ranks, left = np.divmod(roots[rows], width)
        right = next_pos[rows, left]
        before, after = prev_pos[rows, left], next_pos[rows, right]
        merged = table.merged_ids[ranks]
        ids[rows, left], ids[rows, right] = merged, _REMOVED
        next_pos[rows, left], prev_pos[rows, after] = after, left
        set_ranks(rows, right, table.no_rank)
        set_ranks(rows, left, table.ranks(merged, ids[rows, after]))
        rows_with_prev, before, merged = (
            values[before >= 0] for values in (rows, before, merged)
        )
        set_ranks(
            rows_with_prev, before, table.ranks(ids[rows_with_prev, before], merged)
        )
