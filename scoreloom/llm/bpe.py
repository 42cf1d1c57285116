"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Text is split on special tokens, then pre-tokenized into words, numbers, punctuation and whitespace.
The bytes of each piece are merged using a segment tree (see ``merge_trees``). No shuffle is needed,
and only the vocabulary is shipped to tasks.
"""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.errors import InputError
from scoreloom.llm.arrays import (
    binary_array,
    value_lengths,
    list_array,
    lengths_to_offsets,
    expand_ranges,
    with_mapped_column,
)
from scoreloom.llm.frames import TEXT_BYTES, unnest_input_columns, nest_input_columns
from scoreloom.llm.merge_trees import MergeTable, merge_pieces
from scoreloom.llm.tokenizing import BYTE_TO_UNICODE, PieceCache, PreTokenizerPattern

# Byte-level BPE pre-tokenization: contractions, words, numbers, punctuation and whitespace.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"


def encode_documents(docs: DataFrame, tokenizer: "ByteLevelBpe") -> DataFrame:
    """Tokenize each text without truncation and add the result as ``token_ids``.

    Null or empty text yields no ids. Special tokens that appear in the text map to their own ids,
    and none are inserted. Rows are encoded independently: duplicates get the same ids, and empty
    input yields empty output.
    """
    return with_mapped_column(
        docs, "token_ids", TEXT_BYTES, tokenizer.encode, "array<int>"
    )


def decode_documents(df: DataFrame, tokenizer: "ByteLevelBpe") -> DataFrame:
    """Decode ``token_ids``, including special tokens, and add the text as ``decoded``.

    A null list decodes to the empty string. Null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    return with_mapped_column(df, "decoded", "token_ids", tokenizer.decode, "string")


def encode_and_decode(docs: DataFrame, tokenizer: "ByteLevelBpe") -> DataFrame:
    """Apply ``encode_documents`` then ``decode_documents`` in one Python worker instead of two."""

    def round_trip(texts: pa.BinaryArray) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["token_ids", "decoded"]
        )

    schema = "struct<token_ids: array<int>, decoded: string>"
    result_df = with_mapped_column(
        nest_input_columns(docs, content=TEXT_BYTES),
        "coded",
        "content",
        round_trip,
        schema,
    )
    return unnest_input_columns(
        result_df.select("input", "coded.*"), "token_ids", "decoded"
    )


class ByteLevelBpe:
    """A byte-level BPE tokenizer built from the vocabulary and merges in a ``tokenizer.json``."""

    def __init__(self, config: dict):
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._byte_ids = np.array([vocab[char] for char in BYTE_TO_UNICODE])

        unicode_to_byte = {char: byte for byte, char in enumerate(BYTE_TO_UNICODE)}
        id_to_bytes = {
            token_id: bytes(map(unicode_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        # Unknown ids map to an empty sentinel entry at the end.
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._spellings = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._spelling_offsets = lengths_to_offsets(
            [len(token) for token in token_bytes]
        )

        self._piece = PreTokenizerPattern(_PRETOKENIZE_PATTERN)
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @classmethod
    def from_file(cls, path: str) -> "ByteLevelBpe":
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode UTF-8 texts as lists of token ids."""
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        return self._cache.encode(
            pa.array(map(self._pieces, decoded), pa.list_(pa.string()))
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode lists of token ids to text."""
        unknown_id = len(self._spelling_offsets) - 2
        ids = id_lists.flatten().cast(pa.int64()).fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        starts = self._spelling_offsets[ids]
        lengths = self._spelling_offsets[ids + 1] - starts
        offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(value_lengths(id_lists))
        ]
        texts = binary_array(self._spellings[expand_ranges(starts, lengths)], offsets)
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_pieces, max_bytes=12 << 20)

    def _pieces(self, text: str) -> list[str]:
        pieces = []
        for part in self._special.split(text):
            pieces += [part] if part in self._special_ids else self._piece.findall(part)
        return pieces

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        # Represent each special token as a single symbol so that no merges apply to it.
        special_ids = np.array([self._special_ids.get(piece, -1) for piece in pieces])
        piece_bytes = [
            b" " if piece in self._special_ids else piece.encode() for piece in pieces
        ]
        lengths = np.array([len(piece) for piece in piece_bytes])
        symbols = self._byte_ids[np.frombuffer(b"".join(piece_bytes), np.uint8)]
        symbols[lengths_to_offsets(lengths)[:-1][special_ids >= 0]] = special_ids[
            special_ids >= 0
        ]
        return list_array(*merge_pieces(symbols, lengths, self._merges))


def _validate_byte_level_config(config: dict) -> None:
    """Reject options that would make our output differ from the ``tokenizers`` library's."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    is_supported = (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            t.get(option) for t in config["added_tokens"] for option in token_options
        )
    )
    if not is_supported:
        raise InputError("the tokenizer is not a plain byte-level BPE")
