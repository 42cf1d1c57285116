"""Bloom filter that lets rows bypass an expensive step without being shuffled."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from scoreloom.functions.sql import Sql
from scoreloom.operators.relational import aggregate, extend, project
from scoreloom.runtime.scratch import store
from scoreloom.runtime.sizing import broadcast_threshold_bytes

_BYTES_PER_WORD = 16
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter that matches all rows with a selected key, plus a few false positives.

    It is stored as a table of 64-bit words, capped at the broadcast threshold. Too many keys for
    that size only raise the false positive rate. If ``words`` is None, every row matches.
    """

    key: str
    words: DataFrame | None = None
    n_words: int = 0

    @classmethod
    def of(cls, rows: DataFrame, key: str, having: Sql = "count(*) > 0") -> "Sieve":
        """Build a filter for the keys whose rows satisfy ``having``.

        ``having`` must be monotonic: adding rows to a group must never turn it from true to false.
        """
        n_words = broadcast_threshold_bytes(rows.sparkSession) // _BYTES_PER_WORD
        if n_words <= 0:
            return cls(key)
        groups = aggregate(
            extend(rows, _hash=f"xxhash64({key})"), ["_hash"], _wanted=having
        )
        word_index, mask = _bloom_word_and_mask("_hash", n_words)
        key_masks = project(groups.where("_wanted"), _word=word_index, _bits=mask)
        words = aggregate(key_masks, ["_word"], _bits="bit_or(_bits)")
        return cls(key, store(words, "sieve"), n_words)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the matching and non-matching rows. The latter is None if the filter is disabled.

        Rows with the same key always end up on the same side.
        """
        if self.words is None:
            return rows, None
        word_index, mask = _bloom_word_and_mask(f"xxhash64({self.key})", self.n_words)
        might_contain = expr(f"_word = {word_index} AND (_bits & {mask}) = {mask}")
        words = broadcast(self.words)
        return rows.join(words, might_contain, "left_semi"), rows.join(
            words, might_contain, "left_anti"
        )


def _bloom_word_and_mask(key_hash: Sql, n_words: int) -> tuple[Sql, Sql]:
    """Return a key's word index and bit mask, derived from disjoint bit ranges of its hash."""
    bits = (
        f"shiftleft(1L, int(({key_hash} >> {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return (
        f"pmod({key_hash} >> {6 * _BITS_PER_KEY}, {n_words})",
        f"({' | '.join(bits)})",
    )
