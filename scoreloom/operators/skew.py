"""Detect hot keys and salt joins on them to mitigate data skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scoreloom.functions.sql import Sql
from scoreloom.operators.relational import aggregate, extend, lookup, project
from scoreloom.runtime.scratch import store
from scoreloom.runtime.session import hot_group_rows
from scoreloom.runtime.sizing import fits_broadcast, row_count_upper_bound


@dataclass(frozen=True)
class HotKeys:
    """The keys with more than ``spark.scoreloom.hotGroupRows`` rows.

    ``table`` has one row for each, with the number of tasks that it needs; None if no key is hot.
    Keys are told apart by their hash, which keeps the count narrow. A collision can only make an
    ordinary key count as hot, and that never changes a result.
    """

    keys: Sequence[str]
    table: DataFrame | None

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by row count, skipping the count if the whole input fits in one task."""
        if row_count_upper_bound(rows) <= hot_group_rows(rows.sparkSession):
            return cls(keys, None)
        return cls._measure(rows, keys, "count(*)")

    @classmethod
    def of_lookup(
        cls, lookup_table: DataFrame, keys: Sequence[str], matches: str
    ) -> "HotKeys":
        """Detect hot keys from a materialised lookup table with match counts in column ``matches``.

        No key is hot if the table is small enough to broadcast.
        """
        if fits_broadcast(lookup_table):
            return cls(keys, None)
        return cls._measure(lookup_table, keys, f"sum({matches})")

    @classmethod
    def _measure(
        cls, rows: DataFrame, keys: Sequence[str], count_expr: Sql
    ) -> "HotKeys":
        threshold = hot_group_rows(rows.sparkSession)
        bucket_counts = aggregate(
            _with_key_hash(rows, keys),
            ["_key_hash"],
            _shares=f"ceil({count_expr} / {threshold})",
        )
        hot_keys = store(bucket_counts.where("_shares > 1"), "hot_keys")
        return cls(keys, None if hot_keys.isEmpty() else hot_keys)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows with non-hot keys and those with hot keys (None if no key is hot)."""
        if self.table is None:
            return rows, None
        hashed = _with_key_hash(rows, self.keys)
        return (
            hashed.join(self.table, "_key_hash", "left_anti").drop("_key_hash"),
            hashed.join(self.table, "_key_hash", "left_semi").drop("_key_hash"),
        )

    def lookup(
        self, rows: DataFrame, table: DataFrame, row_key: Sequence[str]
    ) -> DataFrame:
        """Left join to a lookup table, salting hot keys to spread their rows across tasks.

        The salt is derived from ``row_key``, so partitioning is deterministic across task retries.
        """
        if self.table is None:
            return lookup(rows, table, self.keys)
        salted = self.salted(rows, row_key, "_salt")
        replicated = self.copied(table, "_salt")
        return lookup(salted, replicated, [*self.keys, "_salt"]).drop("_salt")

    def salted(
        self, rows: DataFrame, hash_columns: Sequence[str], name: str
    ) -> DataFrame:
        """Add salt column ``name`` by hashing ``hash_columns`` into the key's salt buckets."""
        salt = f"pmod(xxhash64({', '.join(hash_columns)}), _shares)"
        return extend(self.with_shares(rows), **{name: salt}).drop("_shares")

    def copied(self, table: DataFrame, name: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key, with the salt in column ``name``."""
        salts = "explode(sequence(0, _shares - 1))"
        return project(self.with_shares(table), *table.columns, **{name: salts})

    def with_shares(self, rows: DataFrame) -> DataFrame:
        """Add ``_shares``, the number of salt buckets for each row's key."""
        if self.table is None:
            return extend(rows, _shares="1L")
        joined = _with_key_hash(rows, self.keys).join(self.table, "_key_hash", "left")
        return extend(joined, _shares="nvl(_shares, 1)").drop("_key_hash")


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return extend(rows, _key_hash=f"xxhash64({', '.join(keys)})")
