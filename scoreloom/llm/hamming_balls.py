"""Find 64-bit fingerprints within a small Hamming distance using a meet-in-the-middle search.

Two fingerprints within distance d share a variant that is at most ceil(d / 2) bit flips from each.
Each fingerprint therefore generates all variants in that Hamming ball, the variants are grouped by
value, and fingerprints that share one are verified as candidate pairs.

The shuffle key of a variant is its bit prefix, called its *cell*. All variants of a fingerprint in
one cell are shuffled as a single row, a sub-ball, and expanded after the shuffle. At distance 3 that
is roughly 60 to 400 rows for the 2,081 variants. Skewed cells are instead expanded before the
shuffle and keyed by the full variant, which bounds the fingerprints per key by the size of a ball.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.llm.arrays import chunks, run_starts
from scoreloom.llm.components import spanning_forest_edges
from scoreloom.llm.frames import checkpoint, complex_literal
from scoreloom.operators.relational import aggregate, extend, lookup, project
from scoreloom.runtime.sizing import broadcast_if_small
from scoreloom.runtime.workers import Batches, map_batches

MAX_DISTANCE = 6

_MIN_CELL_BITS = 10
_VARIANTS_PER_CELL = 1 << 18
_VARIANTS_PER_TASK = 1 << 28
_PREFILTER_MASK = (1 << 20) - 1

_SUB_BALL_COLUMNS = ["cell", "fingerprint", "flips", "spare"]


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_cell_variants: int = 4 * _VARIANTS_PER_CELL,
) -> DataFrame:
    """Return edges (``high``, ``low``) that connect fingerprints within ``max_distance``.

    ``fingerprints`` must be a materialised table of distinct ``fingerprint`` values. The edges form
    a sparse graph with exactly the same connected components as the full set of matching pairs,
    since a cluster of near-duplicates has far too many pairs to list.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE}")
    radius = math.ceil(max_distance / 2)
    n_variants = fingerprints.count() * len(_flip_masks(64, radius))
    tail_bits = 64 - max(
        _MIN_CELL_BITS, (n_variants // _VARIANTS_PER_CELL).bit_length()
    )
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, n_variants // _VARIANTS_PER_TASK)

    prefix_masks = complex_literal(
        (_flip_masks(64 - tail_bits, radius) << tail_bits).tolist(), "array<long>"
    )
    exploded = project(
        fingerprints.repartition(n_tasks, "fingerprint"),
        "fingerprint",
        flips=f"explode({prefix_masks})",
    )
    sub_balls = extend(
        exploded,
        cell=f"(fingerprint ^ flips) & {-1 << tail_bits}L",
        spare=f"{radius} - bit_count(flips)",
    )
    balanced = _split_skewed_cells(sub_balls, tail_bits, radius, max_cell_variants)
    return map_batches(
        balanced.select(*_SUB_BALL_COLUMNS)
        .repartition(2 * n_tasks, "cell")
        .sortWithinPartitions("cell"),
        partial(_find_edges_in_cells, tail_bits=tail_bits, max_distance=max_distance),
        "high long, low long",
    )


@cache
def _flip_masks(n_bits: int, radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` of the lowest ``n_bits`` bits set."""
    bit_subsets = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(n_bits), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_subsets], np.uint64
    ).view(np.int64)


def _split_skewed_cells(
    sub_balls: DataFrame, tail_bits: int, radius: int, max_variants: int
) -> DataFrame:
    tail_masks = [
        _flip_masks(tail_bits, flips_left).tolist() for flips_left in range(radius + 1)
    ]
    ball_size_expr = (
        f"{complex_literal([len(masks) for masks in tail_masks], 'array<long>')}[spare]"
    )
    cell_sizes = aggregate(sub_balls, ["cell"], n_variants=f"sum({ball_size_expr})")
    skewed_cells = checkpoint(
        cell_sizes.where(f"n_variants > {max_variants}"), "overfull_cells"
    )
    if skewed_cells.isEmpty():
        return sub_balls
    flagged = lookup(
        sub_balls, broadcast_if_small(skewed_cells, skewed_cells), ["cell"]
    )
    tail_masks_expr = f"{complex_literal(tail_masks, 'array<array<long>>')}[spare]"
    expanded = extend(
        flagged, tail=f"explode(IF(n_variants IS NULL, array(0L), {tail_masks_expr}))"
    )
    return extend(
        expanded,
        cell="IF(n_variants IS NULL, cell, fingerprint ^ flips ^ tail)",
        flips="flips ^ tail",
        spare="IF(n_variants IS NULL, spare, 0)",
    )


def _find_edges_in_cells(
    batches: Batches, tail_bits: int, max_distance: int
) -> Batches:
    tail_masks = [
        _flip_masks(tail_bits, flips_left)
        for flips_left in range(math.ceil(max_distance / 2) + 1)
    ]
    ball_sizes = np.array([len(masks) for masks in tail_masks])
    for cells, fingerprints, flips, tail_radii in _rebatch_by_cell(batches):
        starts = np.append(run_starts(cells), len(cells))
        for chunk in chunks(
            np.add.reduceat(ball_sizes[tail_radii], starts[:-1]), _VARIANTS_PER_CELL
        ):
            rows = np.arange(starts[chunk.start], starts[chunk.stop])
            variants, sources = [], []
            for flips_left, masks in enumerate(tail_masks):
                selected = rows[tail_radii[rows] == flips_left]
                variants.append(
                    (
                        (fingerprints[selected] ^ flips[selected])[:, None] ^ masks
                    ).ravel()
                )
                sources.append(np.repeat(fingerprints[selected], len(masks)))
            pairs = _match_variants(
                np.concatenate(variants), np.concatenate(sources), max_distance
            )
            yield pa.record_batch(list(spanning_forest_edges(*pairs)), ["high", "low"])


def _rebatch_by_cell(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch sorted input so that no cell is split. Each array has one row per input column."""
    buffer = np.empty((len(_SUB_BALL_COLUMNS), 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch[name].to_numpy() for name in _SUB_BALL_COLUMNS]]
        )
        if last_cell_start := run_starts(buffer[0]).max(initial=0):
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    if buffer.size:
        yield buffer


def _match_variants(
    variants: np.ndarray, sources: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each source fingerprint with the one nearest to their shared variant, then verify.

    This preserves connectivity. A matching pair shares a variant floor(d / 2) flips from one
    fingerprint and ceil(d / 2) from the other, and the fingerprint nearest to that variant is
    within d of both.
    """
    sorted_variants = np.sort(variants)
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
        & _PREFILTER_MASK
    ] = True
    candidates = np.flatnonzero(prefilter[variants & _PREFILTER_MASK])
    variants = variants[candidates]
    sources = sources[candidates]

    # Break ties by the smaller fingerprint so that a retried task produces identical edges.
    order = np.lexsort((sources, _hamming_distance(variants, sources), variants))
    variants = variants[order]
    sources = sources[order]
    starts = run_starts(variants)
    nearest = np.repeat(sources[starts], np.diff(starts, append=len(sources)))
    is_edge = (nearest != sources) & (
        _hamming_distance(nearest, sources) <= max_distance
    )
    return nearest[is_edge], sources[is_edge]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
