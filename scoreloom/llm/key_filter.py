"""A blocked Bloom filter in Spark SQL that drops unmatched rows before a join's shuffle.

As in Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007), all bits
of a key lie in one block, here a 64-bit word. Building the filter takes one ``bit_or`` per word,
and probing it takes one lookup per row in a broadcast table that stores the words in pages.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from scoreloom.llm.frames import checkpoint
from scoreloom.operators.relational import aggregate, extend, project
from scoreloom.runtime.sizing import row_count_upper_bound

KEY_FILTER_BYTES_CONF = "spark.scoreloom.keyFilterBytes"

_PAGE_WORDS = 64
_BITS_PER_KEY = 4
# The false positive rate is about 1 in 200 at the target load, and over 50% at the maximum load.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32


@dataclass(frozen=True)
class KeyFilter:
    """Bloom filter on a table's keys that separates candidate rows from definite non-matches.

    Null is treated as a regular key value. If ``pages`` is None, every row is a candidate.
    """

    keys: Sequence[str]
    pages: DataFrame | None = None
    n_pages: int = 0

    @classmethod
    def of(cls, materialised_df: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter of at most ``spark.scoreloom.keyFilterBytes``.

        Return a pass-through filter if one of that size would not be selective enough.
        """
        max_bytes = int(
            materialised_df.sparkSession.conf.get(KEY_FILTER_BYTES_CONF, str(64 << 20))
        )
        n_keys = row_count_upper_bound(materialised_df)
        max_pages = max_bytes // (8 * _PAGE_WORDS)
        if n_keys >= max_pages * _PAGE_WORDS * _MOST_KEYS_PER_WORD:
            return cls(keys)
        n_pages = min(n_keys // (_PAGE_WORDS * _KEYS_PER_WORD) + 1, max_pages)
        positions = _with_bloom_position(materialised_df, keys, n_pages)
        words = aggregate(positions, ["_page", "_word"], bits="bit_or(_bits)")
        sparse_pages = aggregate(
            words, ["_page"], used="map_from_entries(collect_list((_word, bits)))"
        )
        dense_words = (
            f"transform(sequence(0, {_PAGE_WORDS - 1}), word -> nvl(used[word], 0L))"
        )
        pages = checkpoint(
            project(sparse_pages, "_page", _words=dense_words), "key_filter"
        )
        return cls(keys, pages, n_pages)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the table, plus any false positives."""
        return df if self.pages is None else self._select(df, passing=True)

    def on_candidates(
        self, df: DataFrame, step: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``step`` to candidate rows only. Other rows get null in the columns it adds.

        Rows with the same key take the same branch. ``df`` is scanned twice, which is far cheaper
        than shuffling all of it, so it must be deterministic.
        """
        transformed = step(self.candidates(df))
        if self.pages is None:
            return transformed
        return transformed.unionByName(
            self._select(df, passing=False), allowMissingColumns=True
        )

    def _select(self, df: DataFrame, passing: bool) -> DataFrame:
        positions = _with_bloom_position(df, self.keys, self.n_pages)
        joined = positions.join(broadcast(self.pages), "_page", "left")
        selected = joined.where(
            f"((nvl(_words[_word], 0L) & _bits) = _bits) = {passing}"
        )
        return selected.drop("_page", "_word", "_bits", "_words")


def _with_bloom_position(df: DataFrame, keys: Sequence[str], n_pages: int) -> DataFrame:
    """Add each key's page, word index and bit mask, taken from disjoint bit ranges of one hash."""
    bit_exprs = (
        f"shiftleft(1L, int((_mixed >> {6 * (n + 1)}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return extend(
        extend(df, _mixed=f"xxhash64({', '.join(keys)})"),
        _page=f"((_mixed >>> 32) * {n_pages}L) >> 32",
        _word=f"int(_mixed & {_PAGE_WORDS - 1})",
        _bits=" | ".join(bit_exprs),
    ).drop("_mixed")
