"""A merge-on-read Parquet table that supports upserts and returns the latest row per key."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.sql import Sql, case_when, struct
from scoreloom.operators.relational import extend, first_row_per_group, lookup, project
from scoreloom.runtime import folders
from scoreloom.runtime.session import merge_buckets
from scoreloom.sinks.replacing import SUPERSEDED_DIR
from scoreloom.sinks.tables import table_writer
from scoreloom.sources.files import empty_table

# Part kinds, per bucket: one merge's delta, all deltas since the base compacted, or a full base.
_CHANGES = "changes"
_FOLDED = "folded"
_FULL = "full"


@dataclass
class _Bucket:
    """A bucket's base and delta directories, plus those superseded by later parts."""

    full: list[str]
    changes: list[str]
    outdated: list[str]


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer table that keeps the row with the highest ``version`` columns per key.

    A merge only appends a numbered part, ``NUMBER-BUCKETS-KIND/bucket=N``, and rows are
    deduplicated on read. A part is visible only once Spark has written its success marker, so a
    failed merge leaves the table unchanged. Each bucket is compacted independently after
    ``max_changes`` merges.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str]
    max_changes: int = 16

    def exists(self) -> bool:
        return bool(self._parts())

    def read(self) -> DataFrame:
        """Return the current rows. The result is valid until the next merge."""
        return self._settled(self._buckets().values()).drop("_part")

    def compare(self, df: DataFrame) -> DataFrame:
        """Return the latest input row per key, with the ``action`` that a merge would take.

        The action is 'inserted' for a new key, 'updated' for a newer row, and 'stale' otherwise.
        Only the buckets of the input keys are read.
        """
        keys = self.keys
        version = struct(*self.version)
        buckets = self._buckets()
        affected_buckets = (
            project(df, bucket=self._bucket_of_row()).distinct().collect()
        )
        existing_df = self._settled(buckets[row.bucket] for row in affected_buckets)
        matched_df = lookup(existing_df, df.select(*keys).distinct(), keys, "left_semi")
        joined_df = lookup(
            self._newest(df), project(matched_df, *keys, stored=version), keys
        )
        action = case_when(
            [("stored IS NULL", "'inserted'"), (f"{version} > stored", "'updated'")],
            "'stale'",
        )
        return extend(joined_df, action=action).drop("stored")

    def merge(self, df: DataFrame) -> None:
        """Upsert rows, inserting new keys and replacing older versions. This is idempotent."""
        self._append(self._newest(df), _CHANGES if self.exists() else _FULL)
        self._compact()

    def _compact(self) -> None:
        """Compact due buckets, rewriting a base only once its deltas reach half of its size."""
        due_by_kind = defaultdict(list)
        for bucket in self._buckets().values():
            if len(bucket.changes) >= self.max_changes:
                has_small_deltas = 2 * self._bytes(bucket.changes) < self._bytes(
                    bucket.full
                )
                due_by_kind[_FOLDED if has_small_deltas else _FULL].append(
                    _Bucket([], bucket.changes, []) if has_small_deltas else bucket
                )
        for kind, buckets in due_by_kind.items():
            self._append(self._settled(buckets), kind)
        if due_by_kind:
            self._set_aside_outdated()

    def _set_aside_outdated(self) -> None:
        """Archive superseded buckets and empty parts, since every merge lists all parts."""

        def archive(path: str, name: str) -> None:
            folders.rename(
                self.spark, path, folders.join(self.folder, SUPERSEDED_DIR, name)
            )

        for bucket_id, bucket in self._buckets().items():
            for path in bucket.outdated:
                archive(path, f"bucket={bucket_id}@{path.split('/')[-2]}")
        for part in self._parts():
            if not folders.list_subfolders(self.spark, folders.join(self.folder, part)):
                archive(folders.join(self.folder, part), f"part@{part}")

    def _settled(self, buckets: Iterable[_Bucket]) -> DataFrame:
        """Merge base and delta rows, deduplicating only changed keys. The first write wins ties."""
        buckets = list(buckets)
        base_df = self._scan([path for bucket in buckets for path in bucket.full])
        delta_paths = [path for bucket in buckets for path in bucket.changes]
        if not delta_paths:
            return base_df
        changed_keys_df = self._scan(delta_paths).select(*self.keys)
        matched_df = lookup(base_df, changed_keys_df, self.keys, "left_semi")
        unchanged_df = lookup(base_df, changed_keys_df, self.keys, "left_anti")
        return self._newest(
            matched_df.unionByName(self._scan(delta_paths)), "_part"
        ).unionByName(unchanged_df)

    def _newest(self, df: DataFrame, *tie_breakers: Sql) -> DataFrame:
        return first_row_per_group(
            df, self.keys, [*(f"{name} DESC" for name in self.version), *tie_breakers]
        )

    def _parts(self) -> list[str]:
        return folders.list_complete_datasets(self.spark, self.folder)

    def _bucket_count(self) -> int:
        parts = self._parts()
        return int(parts[0].split("-")[1]) if parts else merge_buckets(self.spark)

    def _bucket_of_row(self) -> Sql:
        return f"pmod(hash({', '.join(self.keys)}), {self._bucket_count()})"

    def _buckets(self) -> dict[int, _Bucket]:
        buckets = defaultdict(lambda: _Bucket([], [], []))
        for part in self._parts():
            part_path = folders.join(self.folder, part)
            for name in folders.list_subfolders(self.spark, part_path):
                bucket = buckets[int(name.removeprefix("bucket="))]
                if not part.endswith(_CHANGES):
                    bucket.outdated, bucket.changes = (
                        bucket.outdated + bucket.changes,
                        [],
                    )
                if part.endswith(_FULL):
                    bucket.outdated += bucket.full
                    bucket.full = [folders.join(part_path, name)]
                else:
                    bucket.changes.append(folders.join(part_path, name))
        return buckets

    def _bytes(self, paths: Sequence[str]) -> int:
        return sum(folders.size(self.spark, path) for path in paths)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, _part int"
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(folders.escape_glob, paths))

    def _append(self, df: DataFrame, kind: str) -> None:
        names = folders.list_subfolders(self.spark, self.folder)
        part_number = (
            max((int(name[:10]) for name in names if name != SUPERSEDED_DIR), default=0)
            + 1
        )
        part_path = folders.join(
            self.folder, f"{part_number:010d}-{self._bucket_count()}-{kind}"
        )
        bucketed_df = extend(df, _part=str(part_number), bucket=self._bucket_of_row())
        table_writer(bucketed_df).partitionBy("bucket").parquet(part_path)
