"""Shared tokenizer utilities: file lookup, pre-tokenization patterns and a piece-level cache."""

import os
import re
import sys
from collections.abc import Callable
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from scoreloom.errors import InputError
from scoreloom.llm.arrays import (
    chunks,
    value_lengths,
    list_array,
    lengths_to_offsets,
    run_starts,
    uint32_bytes,
)

# Vocabulary files map printable bytes to themselves and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_UNICODE = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)

_UNICODE_CLASSES = (r"\p{L}", r"\p{N}", r"\s")
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

_EMPTY_CACHE = pa.schema({"piece": pa.string(), "ids": pa.binary()}).empty_table()


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


class PreTokenizerPattern:
    """A pre-tokenizer regex compiled for ``re`` with the ``tokenizers`` library's Unicode classes.

    The letter, number and whitespace classes may only appear inside square brackets.
    """

    def __init__(self, pattern: str):
        # ``re`` only uses a lookup table for classes within the Basic Multilingual Plane (BMP).
        self._basic = re.compile(_expand_unicode_classes(pattern, 0xFFFF))
        self._any = re.compile(_expand_unicode_classes(pattern, sys.maxunicode))

    def findall(self, text: str) -> list[str]:
        return (self._any if _NON_BMP_PATTERN.search(text) else self._basic).findall(
            text
        )


def _expand_unicode_classes(pattern: str, max_code_point: int) -> str:
    for name in _UNICODE_CLASSES:
        ranges = (
            map(chr, bounds)
            for bounds in _get_code_point_ranges(name)
            if bounds[1] <= max_code_point
        )
        pattern = pattern.replace(
            name, "".join("-".join(map(re.escape, endpoints)) for endpoints in ranges)
        )
    return pattern


@cache
def _get_code_point_ranges(character_class: str) -> list[tuple[int, int]]:
    """Return the inclusive code point ranges of a character class.

    Uses the Unicode version of the ``tokenizers`` library, which may differ from Python's.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    class_chars = normalizers.Replace(
        Regex(f"[^{character_class}]+"), ""
    ).normalize_str(all_chars)
    code_points = np.frombuffer(class_chars.encode("utf-32-le"), "<i4")
    runs = np.split(
        code_points, run_starts(code_points - np.arange(len(code_points)))[1:]
    )
    return [(int(run[0]), int(run[-1])) for run in runs]


def encode_distinct(
    texts: pa.ListArray, encode: Callable[[pa.StringArray], pa.BinaryArray]
) -> pa.ListArray:
    """Return the token ids of pre-tokenized texts, encoding each distinct piece only once.

    ``encode`` receives the deduplicated pieces and must return ids in ``uint32_bytes`` format.
    """
    pieces = texts.flatten().dictionary_encode()
    encoded = encode(pieces.dictionary).take(pieces.indices)
    offsets = (
        lengths_to_offsets(value_lengths(encoded))[
            lengths_to_offsets(value_lengths(texts))
        ]
        // 4
    )
    return list_array(np.frombuffer(encoded.buffers()[2], "<i4", offsets[-1]), offsets)


class PieceCache:
    """Caches token ids per piece of text to avoid re-encoding frequent words."""

    def __init__(self, encode: Callable[[list[str]], pa.ListArray], max_bytes: int):
        self._encode = encode
        self._max_bytes = max_bytes
        self._known = _EMPTY_CACHE

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of pre-tokenized texts, each given as a list of pieces."""
        return encode_distinct(texts, self._look_up)

    def _look_up(self, distinct_pieces: pa.StringArray) -> pa.BinaryArray:
        if self._known.nbytes > self._max_bytes:
            self._known = _EMPTY_CACHE
        hit_indices = pc.index_in(self._known["piece"], distinct_pieces)
        id_chunks = self._known["ids"].filter(hit_indices.is_valid()).chunks
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_pieces)), hit_indices)
        for chunk in chunks(value_lengths(distinct_pieces)[miss_indices]):
            pieces = distinct_pieces.take(miss_indices[chunk])
            id_chunks.append(
                uint32_bytes(
                    self._encode(pieces.to_numpy(zero_copy_only=False).tolist())
                )
            )
            new_entries = pa.table([pieces, id_chunks[-1]], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, new_entries])
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.chunked_array(id_chunks, pa.binary()).combine_chunks().take(order)
