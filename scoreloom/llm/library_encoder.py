"""Encode texts with any tokenizer file from the Hugging Face ``tokenizers`` library."""

import json
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scoreloom.errors import InputError
from scoreloom.llm.arrays import list_array, lengths_to_offsets, uint32_bytes
from scoreloom.llm.tokenizing import (
    BYTE_TO_UNICODE,
    PieceCache,
    PreTokenizerPattern,
    encode_distinct,
)

# Chunks of about 4,000 characters that end on a word boundary. The normaliser is slow on long texts.
_TEXT_CHUNK_PATTERN = re.compile("(?s).{1,4000}[^ ]*")


@dataclass(frozen=True)
class LibraryEncoder:
    """Encodes full texts without special tokens, truncation or padding.

    Set ``by_words`` for a tokenizer that pre-tokenizes with a regex and drops whitespace. A text's
    token ids are then the concatenated ids of its words, and encoding only the distinct words is
    many times faster.
    """

    definition: str
    by_words: bool = False

    @classmethod
    def from_file(cls, path: str, by_words: bool = False) -> "LibraryEncoder":
        encoder = cls(Path(path).read_text(encoding="utf-8"), by_words)
        probe = pa.array([b" One  two,\tthree\r\nfour's\x0b56\x0c7 "])
        if encoder.encode(probe) != cls(encoder.definition).encode(probe):
            raise InputError(f"{path} does not encode a text word by word")
        return encoder

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        try:
            decoded = texts.cast(pa.string())
        except pa.ArrowInvalid:
            decoded = pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )
        if self.by_words:
            return _get_word_encoder(self.definition).encode(decoded)
        return _encode_full_texts(_tokenizer(self.definition), decoded)


class _CachingWordEncoder:
    """Uses the tokenizer to normalise each distinct word once and encode each distinct piece once."""

    def __init__(self, definition: str):
        self._tokenizer = _tokenizer(definition)
        self._piece_or_space = PreTokenizerPattern(
            f" |{_get_split_pattern(json.loads(definition))}"
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._unusual = "|".join([r"^$|[\p{Z}\x85]", *map(re.escape, added_tokens)])
        self._pieces = PieceCache(self._encode_pieces, max_bytes=48 << 20)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        return encode_distinct(pc.ascii_split_whitespace(texts), self._encode_words)

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode words, using the full tokenizer for any with special tokens or Unicode spaces."""
        needs_fallback = pc.match_substring_regex(words, self._unusual)
        plain_ids = self._encode_plain(pc.if_else(needs_fallback, "-", words))
        fallback_ids = _encode_full_texts(self._tokenizer, words.filter(needs_fallback))
        return pc.replace_with_mask(
            uint32_bytes(plain_ids), needs_fallback, uint32_bytes(fallback_ids)
        )

    def _encode_plain(self, words: pa.StringArray) -> pa.ListArray:
        text = pc.binary_join(list_array(words, [0, len(words)]), " ")[0].as_py()
        if self._tokenizer.normalizer is not None:
            text = "".join(
                map(
                    self._tokenizer.normalizer.normalize_str,
                    _TEXT_CHUNK_PATTERN.findall(text),
                )
            )
        matches = pa.array(self._piece_or_space.findall(text), pa.string())
        is_space = pc.equal(matches, " ").to_numpy(zero_copy_only=False)
        word_ends = np.append(np.flatnonzero(is_space), len(matches)) - np.arange(
            len(words)
        )
        return self._pieces.encode(
            list_array(matches.filter(~is_space), np.append(0, word_ends))
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        byte_level_text = (
            " ".join(pieces).encode().decode("latin-1").translate(BYTE_TO_UNICODE)
        )
        ids, counts = [], []
        for tokens in map(
            self._tokenizer.model.tokenize,
            byte_level_text.split(BYTE_TO_UNICODE[ord(" ")]),
        ):
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        return list_array(pa.array(ids, pa.int32()), lengths_to_offsets(counts))


def _get_split_pattern(definition: dict) -> str:
    match definition["pre_tokenizer"]:
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if not any(token["normalized"] for token in definition["added_tokens"]):
            return pattern
    raise InputError("this tokenizer does not pick its pieces by a pattern alone")


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.StringArray) -> pa.ListArray:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


# Reuse the encoder and its piece cache for the lifetime of the Python worker.
_get_word_encoder = lru_cache(maxsize=1)(_CachingWordEncoder)
