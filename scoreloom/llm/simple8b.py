"""Simple-8b word-aligned integer encoding (Anh and Moffat, 2010), with escapes and blocks.

The top four bits of each 64-bit word select how many values are packed into the other 60 bits. A
value that does not fit, such as a negative label or a hashed id, is encoded as an escape marker
and stored as a raw word at the end of its block. Words never span blocks, so any range of blocks
can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from scoreloom.llm.arrays import lengths_to_offsets, expand_ranges

# Values per word and bits per value, indexed by selector. Width 0 encodes a run of zeros.
_SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_SELECTOR_BIT_WIDTHS = 60 // _SELECTOR_COUNTS

_ESCAPE_VALUE = np.uint64((1 << 60) - 1)
_NO_SELECTOR = 255

BLOCK_VALUES = 2048


class EncodedBlocks(NamedTuple):
    """Encoded words, plus the end offsets of each block's packed words and raw words."""

    words: np.ndarray
    block_ends: np.ndarray


def encode(values: np.ndarray, block_size: int = BLOCK_VALUES) -> EncodedBlocks:
    """Encode 64-bit integers in blocks of ``block_size`` values. The last block may be shorter."""
    raw = np.ascontiguousarray(values, np.int64).view(np.uint64)
    values = np.minimum(raw, _ESCAPE_VALUE)
    selectors = _find_densest_selectors(values, block_size)
    starts = _find_word_starts(_SELECTOR_COUNTS[selectors], block_size)
    packed = _pack_words(values, starts, selectors[starts])

    escaped = np.flatnonzero(values == _ESCAPE_VALUE)
    block_bounds = np.arange(0, len(values) + block_size, block_size)
    word_counts = np.column_stack(
        [np.diff(np.searchsorted(pos, block_bounds)) for pos in (starts, escaped)]
    )
    block_ends = np.cumsum(word_counts).reshape(-1, 2)
    is_raw = _raw_word_mask(block_ends)
    words = np.empty(len(is_raw), np.uint64)
    words[~is_raw], words[is_raw] = packed, raw[escaped]
    return EncodedBlocks(words, block_ends)


def decode(encoded: EncodedBlocks) -> np.ndarray:
    """Decode whole blocks. Unpacking is vectorized across words with the same selector."""
    is_raw = _raw_word_mask(encoded.block_ends)
    packed = encoded.words[~is_raw]
    selectors = (packed >> np.uint64(60)).astype(np.uint8)
    offsets = lengths_to_offsets(_SELECTOR_COUNTS[selectors])
    values = np.zeros(offsets[-1], np.uint64)
    for indices, count, width in _group_by_selector(selectors):
        words, starts = packed[indices], offsets[indices]
        for slot in range(count):
            values[starts + slot] = words >> (slot * width) & ((1 << width) - 1)
    values[values == _ESCAPE_VALUE] = encoded.words[is_raw]
    return values.view(np.int64)


def _find_densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return, for each position, the selector that packs the most values starting there."""
    bit_widths = np.full(
        -(-len(values) // block_size) * block_size, _NO_SELECTOR, np.uint8
    )
    bit_widths[: len(values)] = np.minimum(np.frexp(values.view(np.int64))[1], 60)
    padding = ((0, 0), (0, _SELECTOR_COUNTS[0]))
    max_widths = np.pad(
        bit_widths.reshape(-1, block_size), padding, constant_values=_NO_SELECTOR
    )
    selectors = np.full(
        (len(max_widths), block_size), len(_SELECTOR_COUNTS) - 1, np.uint8
    )
    for selector in range(len(_SELECTOR_COUNTS) - 2, -1, -1):
        # Sliding maximum: two overlapping windows of the previous size cover one of this size.
        shift = _SELECTOR_COUNTS[selector] - _SELECTOR_COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:, :-shift], max_widths[:, shift:])
        selectors -= max_widths[:, :block_size] <= int(_SELECTOR_BIT_WIDTHS[selector])
    return selectors.ravel()[: len(values)]


def _find_word_starts(counts: np.ndarray, block_size: int) -> np.ndarray:
    """Return the index of each word's first value, advancing through all blocks in lockstep."""
    is_start = np.zeros(len(counts), bool)
    positions = np.arange(0, len(counts), block_size)
    while len(positions):
        is_start[positions] = True
        positions = positions + counts[positions]
        positions = positions[(positions % block_size > 0) & (positions < len(counts))]
    return np.flatnonzero(is_start)


def _pack_words(
    values: np.ndarray, starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    packed = selectors.astype(np.uint64) << np.uint64(60)
    for indices, count, width in _group_by_selector(selectors):
        words = packed[indices]
        word_starts = starts[indices]
        for slot in range(count):
            words |= values[word_starts + slot] << (slot * width)
        packed[indices] = words
    return packed


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, value count, bit width) per selector in use, skipping zero runs."""
    return [
        (
            np.flatnonzero(selectors == selector),
            int(_SELECTOR_COUNTS[selector]),
            int(_SELECTOR_BIT_WIDTHS[selector]),
        )
        for selector in np.flatnonzero(np.bincount(selectors)).tolist()
        if _SELECTOR_BIT_WIDTHS[selector]
    ]


def _raw_word_mask(block_ends: np.ndarray) -> np.ndarray:
    is_raw = np.zeros(block_ends.max(initial=0), bool)
    is_raw[expand_ranges(block_ends[:, 0], block_ends[:, 1] - block_ends[:, 0])] = True
    return is_raw
