"""Repeated substring detection using merged Burrows-Wheeler transforms (BWTs).

Only small shards of strings are suffix-sorted. Their BWTs are merged by refining an interleave, as
in Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). As in Egidi and
Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017), the pass that separates two
adjacent suffixes gives their longest common prefix (LCP) length, and resolved blocks are skipped.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from scoreloom.llm.arrays import chunks, lengths_to_offsets, is_run_start, expand_ranges

# String terminator symbol. Byte b is encoded as symbol b + 1.
END = 0

SHARD_SYMBOLS = 30_000


class ShardBwt(NamedTuple):
    """A shard's BWT and suffix array: the preceding symbol and start of each sorted suffix."""

    symbols: np.ndarray
    positions: np.ndarray


class MergedBwt(NamedTuple):
    """Row indices of the concatenated BWTs in merged order, and the matching LCP array."""

    interleave: np.ndarray
    common_prefixes: np.ndarray


def min_owner_per_window(
    content: np.ndarray,
    lengths: np.ndarray,
    owners: np.ndarray,
    window: int,
    shard_symbols: int = SHARD_SYMBOLS,
) -> np.ndarray:
    """Return the minimum owner of the window starting at each byte of the concatenated strings.

    The minimum is taken over the ``owners`` of all strings that contain the same ``window`` bytes.
    Positions with fewer than ``window`` bytes left in their string get that string's owner.
    """
    offsets = lengths_to_offsets(lengths + 1)
    byte_positions = expand_ranges(offsets[:-1], lengths)
    text = np.full(offsets[-1], END, np.uint16)
    text[byte_positions] = content.astype(np.uint16) + 1

    shard_bounds = [
        (offsets[chunk.start], offsets[chunk.stop])
        for chunk in chunks(lengths, shard_symbols)
    ]
    bwts = [build_bwt(text[start:end]) for start, end in shard_bounds]
    merged = merge([shard.symbols for shard in bwts], window)
    positions = [
        start + shard.positions for (start, _), shard in zip(shard_bounds, bwts)
    ]
    suffix_array = np.concatenate(positions)[merged.interleave]

    interval_starts = np.flatnonzero(merged.common_prefixes < window)
    min_owners = np.minimum.reduceat(
        np.repeat(owners, lengths + 1)[suffix_array], interval_starts
    )
    owner_by_position = np.empty(len(text), owners.dtype)
    owner_by_position[suffix_array] = np.repeat(
        min_owners, np.diff(interval_starts, append=len(text))
    )
    return owner_by_position[byte_positions]


def build_bwt(text: np.ndarray) -> ShardBwt:
    """Build the BWT of one shard of ``END``-terminated strings.

    Each iteration sorts the suffixes that are still tied, using 64-bit keys that pack the position
    and the ranks of as many consecutive segments as fit. A suffix's rank is 1 plus the number of
    smaller suffixes.
    """
    size = len(text)
    position_bits = size.bit_length()
    ranks = np.append(np.cumsum(np.bincount(text) > 0).take(text), 0)
    suffix_array = np.empty(size, np.int64)
    tied = slots = np.arange(size)
    sorted_length = 1
    while len(tied):
        rank_bits = int(ranks.max()).bit_length()
        n_segments = (63 - position_bits) // rank_bits
        keys = ranks.take(tied)
        for segment in range(1, n_segments):
            keys <<= rank_bits
            keys |= ranks[min(segment * sorted_length, size) :].take(tied, mode="clip")
        keys = np.sort(keys << position_bits | tied)
        tied = keys & ((1 << position_bits) - 1)
        is_group_start = is_run_start(keys >> position_bits)
        suffix_array[slots], ranks[tied] = (
            tied,
            np.maximum.accumulate(slots * is_group_start) + 1,
        )
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied = tied.take(still_tied)
        slots = slots.take(still_tied)
        sorted_length *= n_segments
    return ShardBwt(text.take(suffix_array - 1), suffix_array)


def merge(bwts: Sequence[np.ndarray], depth: int) -> MergedBwt:
    """Interleave BWTs by the first ``depth`` symbols of their suffixes, without the source text.

    After h passes, rows that share an h-symbol prefix form a block. Prepending the same symbol to
    rows of one block yields rows that also share a block. So when a block splits, the next pass
    only needs to split the blocks it maps to, in the same order. Common prefixes are capped at
    ``depth`` and never extend past ``END``.
    """
    symbols = np.concatenate(bwts)
    shard_offsets = lengths_to_offsets([len(shard) for shard in bwts])
    symbol_order = np.concatenate(
        [
            offset + np.argsort(shard, kind="stable")
            for offset, shard in zip(shard_offsets, bwts)
        ]
    )
    indices = np.arange(len(symbols))
    # Last-to-first (LF) mapping: the row of the suffix that is one symbol longer.
    lf_mapping = np.empty_like(indices)
    lf_mapping[symbol_order] = indices

    first_symbols = symbols.take(symbol_order)
    rows = np.argsort(first_symbols, kind="stable")
    first_symbols = first_symbols.take(rows)
    is_block_start = is_run_start(first_symbols) | (first_symbols == END)
    common_prefixes = np.where(is_block_start, 0, depth)

    # A block's id is its start index in the interleave.
    blocks = np.maximum.accumulate(indices * is_block_start).astype(np.int32)
    block_by_row = np.empty_like(blocks)
    block_by_row[rows] = blocks
    for prefix_length in range(1, depth):
        prev_symbols = symbols.take(rows)
        order = np.argsort(prev_symbols, kind="stable")[
            np.count_nonzero(prev_symbols == END) :
        ]
        if not len(order):
            break
        rows = lf_mapping.take(rows).take(order)

        # Find the new blocks, their parent blocks, and their offsets within those parents.
        starts = np.flatnonzero(
            is_run_start(blocks.take(order)) | is_run_start(prev_symbols.take(order))
        )
        sizes = np.diff(starts, append=len(rows))
        parents = block_by_row.take(rows.take(starts))
        is_first_child = is_run_start(parents)
        block_ids = parents + starts - np.maximum.accumulate(starts * is_first_child)
        common_prefixes[block_ids.compress(~is_first_child)] = prefix_length

        split_indices = np.flatnonzero(~(is_first_child & np.roll(is_first_child, -1)))
        starts = starts.take(split_indices)
        sizes = sizes.take(split_indices)
        block_ids = block_ids.take(split_indices)
        rows = rows.take(expand_ranges(starts, sizes))
        blocks = np.repeat(block_ids.astype(np.int32), sizes)
        block_by_row[rows] = blocks
    sorted_keys = np.sort(block_by_row.astype(np.int64) << 32 | indices)
    return MergedBwt(sorted_keys & 0xFFFFFFFF, common_prefixes)
