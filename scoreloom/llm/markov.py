"""Variable-order character Markov models for short texts, trained on a whole table.

Each character is predicted from the longest context in the model, interpolated with shorter
contexts as in Witten and Bell, "The Zero-Frequency Problem" (1991). As in the suffix trees of
Ron, Singer and Tishby (1996), the order depends on the data: an n-gram is stored only if it reaches
a minimum relative frequency. The probability mass of pruned n-grams backs off to the shorter
context, so probabilities still sum to one and the model size is bounded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.llm.arrays import (
    chunks,
    value_lengths,
    lengths_to_offsets,
    expand_ranges,
)
from scoreloom.operators.relational import aggregate, extend
from scoreloom.runtime.workers import Batches, map_batches

# Byte b is encoded as symbol b + 1, and _EDGE marks the start and end of a text. No symbol is 0, so
# an n-gram can be packed into an integer that also encodes its length.
_EDGE = _N_SYMBOLS = 257
_SYMBOL_BITS = 9
_MAX_ORDER = 63 // _SYMBOL_BITS - 1
_SYMBOLS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class MarkovConfig:
    """Contexts have up to ``highest`` bytes. Each order has at most 1 / ``min_share`` entries."""

    highest: int = 5
    min_share: float = 2**-16

    def __post_init__(self):
        if not 0 <= self.highest <= _MAX_ORDER or self.min_share <= 0:
            raise ValueError(f"the order is 0 to {_MAX_ORDER}, and the share above 0")


@dataclass(frozen=True)
class _Table:
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "_Table":
        order = np.argsort(keys)
        return cls(
            np.append(keys[order], np.iinfo(np.int64).max), np.append(values[order], 0)
        )

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class MarkovModel:
    """P(c | context) = shares[context c] + escapes[context] * P(c | the next shorter context)."""

    shares: _Table
    escapes: _Table

    def log_likelihoods(self, texts: pa.BinaryArray) -> np.ndarray:
        """Return the natural log-probability of each text, including its end-of-text symbol."""
        symbols = _PaddedSymbols(texts, _MAX_ORDER)
        totals = np.zeros(len(texts))
        for text_indices, positions in symbols.stretches():
            probs = np.full(len(positions), 1 / _N_SYMBOLS)
            for ngrams in symbols.grams(positions):
                escape_probs = self.escapes.get(ngrams >> _SYMBOL_BITS, 1)
                if (escape_probs == 1).all():
                    break
                probs = self.shares.get(ngrams, 0) + escape_probs * probs
            np.add.at(totals, text_indices, np.log(probs))
        return totals


def train_markov_model(
    texts: DataFrame, config: MarkovConfig = MarkovConfig()
) -> MarkovModel:
    """Train on every byte of the ``content`` column. Empty input gives a uniform distribution."""
    n_symbols = aggregate(texts, [], n="nvl(sum(length(content) + 1L), 0)").first().n
    min_count = math.ceil(config.min_share * n_symbols)
    count_fn = partial(_count_ngrams, order=config.highest)
    partial_counts_df = map_batches(
        texts.select("content"), count_fn, "gram long, n long"
    )
    ngrams_df = extend(
        aggregate(partial_counts_df, ["gram"], n="sum(n)"),
        context=f"gram >> {_SYMBOL_BITS}",
    )
    contexts_df = aggregate(
        ngrams_df,
        ["context"],
        weight="sum(n) + count(*)",
        passed_on=f"sum(IF(n < {min_count}, n, 0)) + count(*)",
        kept=f"collect_list(IF(n < {min_count}, NULL, struct(gram, n)))",
    )
    table = contexts_df.where("size(kept) > 0").toArrow()
    weights = table["weight"].to_numpy()
    frequent_ngrams = table["kept"].combine_chunks()
    keys, counts = (field.to_numpy() for field in frequent_ngrams.flatten().flatten())
    return MarkovModel(
        shares=_Table.of(
            keys, counts / np.repeat(weights, value_lengths(frequent_ngrams))
        ),
        escapes=_Table.of(
            table["context"].to_numpy(), table["passed_on"].to_numpy() / weights
        ),
    )


class _PaddedSymbols:
    """Concatenated texts, each padded with ``order`` boundary symbols before it and one after."""

    def __init__(self, texts: pa.BinaryArray, order: int):
        lengths = value_lengths(texts)
        self._order = order
        self._offsets = lengths_to_offsets(lengths + order + 1)
        self._symbols = np.full(self._offsets[-1], _EDGE, np.int16)
        content = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        self._symbols[expand_ranges(self._offsets[:-1] + order, lengths)] = (
            content.astype(np.int16) + 1
        )

    def stretches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (text indices, positions) for the symbols to predict."""
        for start in range(0, len(self._symbols), _SYMBOLS_PER_CHUNK):
            positions = np.arange(
                start, min(start + _SYMBOLS_PER_CHUNK, len(self._symbols))
            )
            text_indices = np.searchsorted(self._offsets, positions, side="right") - 1
            is_predicted = positions >= self._offsets[text_indices] + self._order
            yield text_indices[is_predicted], positions[is_predicted]

    def grams(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the packed n-grams that end at ``positions``, in increasing length from 1."""
        ngrams = np.zeros(len(positions), np.int64)
        for lag in range(self._order + 1):
            ngrams = (
                ngrams
                | self._symbols[positions - lag].astype(np.int64) << lag * _SYMBOL_BITS
            )
            yield ngrams


def _count_ngrams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        for chunk in chunks(value_lengths(batch["content"])):
            symbols = _PaddedSymbols(batch["content"][chunk], order)
            for _, positions in symbols.stretches():
                ngrams, counts = np.unique(
                    np.concatenate([*symbols.grams(positions)]), return_counts=True
                )
                yield pa.record_batch(dict(gram=ngrams, n=counts))
