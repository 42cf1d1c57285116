"""Warehouse snapshots, each stored in a folder named after its timestamp."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scoreloom.errors import SnapshotError
from scoreloom.functions import ids
from scoreloom.functions.sql import Sql, quote
from scoreloom.operators.relational import extend
from scoreloom.runtime import commits, folders
from scoreloom.sinks import tables

# Increment whenever the layout or semantics of a snapshot's outputs change.
CONFIG_VERSION = 1

_FOLDER_NAME_PATTERN = re.compile(r"(\d{4}-\d\d-\d\dT\d\d)-(\d\d)-(\d\d)Z")


class TableLayout(NamedTuple):
    """A table's name and sort columns within a snapshot."""

    name: str
    sort_by: tuple[str, ...]


_CELL_ORDER = ("composite_slug", "model_key", "benchmark_key", "metric_key")
_RESULTS_ORDER = ("composite_slug", "metric_route", "model_key")

CANONICAL_TABLES = {
    # End the sort order with the fact key so that a cell with many facts can span multiple files.
    "fact_table": TableLayout(
        "fact_results", (*_CELL_ORDER, "record_path", "result_idx")
    ),
    "benchmarks_dim": TableLayout("benchmarks", ("composite_slug", "benchmark_key")),
    "composites_dim": TableLayout("composites", ("composite_slug",)),
    "families_dim": TableLayout("families", ("family_id",)),
    "models_dim": TableLayout("models", ("model_key",)),
    "metrics_dim": TableLayout("canonical_metrics", ("id",)),
}
# Small auxiliary tables that the views and documents need in addition to the canonical tables.
CONTEXT_TABLES = {
    "sources": TableLayout("context/sources", ("source_config",)),
    "canonical_composites": TableLayout("context/canonical_composites", ("id",)),
    "canonical_families": TableLayout("context/canonical_families", ("id",)),
    "registry_overrides": TableLayout(
        "context/registry_overrides", ("kind", "subject", "replacement")
    ),
    "account": TableLayout("context/account", ()),
}
VIEWS = {
    "results_view": TableLayout("results_view", _RESULTS_ORDER),
    "models_view": TableLayout("models_view", ("model_key",)),
    "evals_view": TableLayout("evals_view", ("eval_route",)),
}
NESTED_VIEWS = {
    "nested_results": TableLayout("nested/results_view", _RESULTS_ORDER),
    "nested_models": TableLayout("nested/models_view", ("model_key",)),
    "nested_evals": TableLayout("nested/evals_view", ("eval_route",)),
    "nested_organisation_scores": TableLayout(
        "nested/organisation_scores", ("group_id", "org_key")
    ),
}
LAYOUTS = {**CANONICAL_TABLES, **CONTEXT_TABLES, **VIEWS, **NESTED_VIEWS}

# Maps each expensive table to the narrow upstream table that already contains its keys.
KEY_SOURCES = {
    "fact_table": "facts",
    "benchmarks_dim": "appearances",
    "metrics_dim": "canonical_metrics",
    "results_view": "cells",
    "evals_view": "evals",
    "nested_results": "results_view",
    "nested_models": "models_view",
    "nested_evals": "evals_view",
}
_ROUTES = {"eval_route": ids.eval_route(), "metric_route": ids.metric_route()}


@dataclass(frozen=True, order=True)
class SnapshotId:
    """A UTC timestamp with second precision. ``str`` returns it in ISO 8601 format."""

    time: datetime

    @classmethod
    def parse(cls, text: str) -> "SnapshotId":
        """Parse an ISO 8601 timestamp (UTC unless it has a time zone) or a snapshot folder name."""
        try:
            timestamp = datetime.fromisoformat(
                _FOLDER_NAME_PATTERN.sub(r"\1:\2:\3Z", text)
            )
        except ValueError as error:
            raise SnapshotError(f"{text!r} is no snapshot id") from error
        utc_time = (
            timestamp.astimezone(UTC)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=UTC)
        )
        return cls(utc_time.replace(microsecond=0))

    @classmethod
    def now(cls) -> "SnapshotId":
        return cls(datetime.now(UTC).replace(microsecond=0))

    def __str__(self) -> str:
        return self.time.strftime("%Y-%m-%dT%H:%M:%SZ")

    @property
    def folder_name(self) -> str:
        return str(self).replace(":", "-")

    @property
    def literal(self) -> Sql:
        return f"TIMESTAMP_LTZ {quote(str(self))}"


@dataclass(frozen=True)
class Snapshot:
    """A snapshot folder under a root. Every dataset written to it includes the snapshot ID."""

    spark: SparkSession
    root: str
    id: SnapshotId

    @classmethod
    def find(
        cls, spark: SparkSession, root: str, snapshot_id: str | None = None
    ) -> "Snapshot":
        """Return the existing snapshot with the given ID, or the latest one by default.

        A published folder is ignored until its first copy has been committed.
        """
        names = [
            name
            for name in folders.list_subfolders(spark, root)
            if _FOLDER_NAME_PATTERN.fullmatch(name)
        ]
        if snapshot_id is not None:
            names = [
                name
                for name in names
                if name == SnapshotId.parse(snapshot_id).folder_name
            ]
        for name in reversed(names):
            if (
                commits.get_committed_write_ids(spark, folders.join(root, name))
                != frozenset()
            ):
                return cls(spark, root, SnapshotId.parse(name))
        raise SnapshotError(f"{root} holds no snapshot {snapshot_id or ''}".rstrip())

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Snapshot":
        """Return the snapshot at ``folder``, or the latest one under it if ``folder`` is a root."""
        root, separator, name = folder.rstrip("/").rpartition("/")
        if _FOLDER_NAME_PATTERN.fullmatch(name):
            return cls.find(spark, root + separator or ".", name)
        return cls.find(spark, folder)

    @property
    def folder(self) -> str:
        return folders.join(self.root, self.id.folder_name)

    def write(
        self, table: str, df: DataFrame, keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Write one of the tables in ``LAYOUTS`` and return the written data.

        ``keys_from`` is a materialised table with roughly the same keys; see ``KEY_SOURCES``.
        """
        layout = LAYOUTS[table]
        if keys_from is not None:
            keys_from = extend(
                keys_from, **{c: _ROUTES[c] for c in layout.sort_by if c in _ROUTES}
            )
        output_df = df.selectExpr(f"{self.id.literal} AS snapshot_id", "*")
        return tables.write_table(output_df, self.folder, *layout, keys_from)

    def has(self, table: str) -> bool:
        return folders.exists(
            self.spark, tables.table_path(self.folder, LAYOUTS[table].name)
        )

    def read(self, table: str) -> DataFrame:
        """Read one of the tables in ``LAYOUTS``."""
        return self.read_named(LAYOUTS[table].name)

    def read_named(self, name: str) -> DataFrame:
        if not folders.is_complete(self.spark, tables.table_path(self.folder, name)):
            raise SnapshotError(f"{self.folder} has no complete table {name}")
        return tables.read_table(self.spark, self.folder, name)

    def stamp(self, entries_df: DataFrame) -> DataFrame:
        """Prepend a string ``snapshot_id`` column to a document's entries."""
        return entries_df.selectExpr(f"{quote(str(self.id))} AS snapshot_id", "*")

    def write_document(
        self, name: str, entries_df: DataFrame, *sort_by: str
    ) -> DataFrame:
        """Write a JSON document and return the written entries."""
        return tables.write_document(self.stamp(entries_df), self.folder, name, sort_by)

    def read_document(self, name: str, schema: str) -> DataFrame:
        return tables.read_document(self.spark, self.folder, name, schema)

    def datasets(self) -> list[str]:
        """List the paths of all tables and documents, relative to the snapshot folder."""
        return list(_list_datasets(self.spark, self.folder))

    def seal(self, table_names: Iterable[str] | None = None) -> None:
        """Write a seal marker recording that the snapshot, or just ``table_names``, is consistent.

        The marker name is a fingerprint of the files it covers. Any later write invalidates it,
        regardless of the writer or the run's outcome, so the snapshot is incomplete until resealed.
        """
        folders.touch(
            self.spark, folders.join(self.folder, self._seal_path(table_names))
        )

    def require_sealed(self, table_names: Iterable[str] | None = None) -> str:
        """Return the seal marker's snapshot-relative path, raising if it is missing or stale."""
        seal_path = self._seal_path(table_names)
        if not folders.exists(self.spark, folders.join(self.folder, seal_path)):
            raise SnapshotError(
                f"{self.folder} is unfinished, or has changed since it was finished"
            )
        return seal_path

    def _seal_path(self, table_names: Iterable[str] | None) -> str:
        table_paths = (
            LAYOUTS[table].name + tables.TABLE_SUFFIX for table in table_names or ()
        )
        fingerprints = [
            (
                dataset,
                folders.fingerprint_parts(
                    self.spark, folders.join(self.folder, dataset)
                ),
            )
            for dataset in (
                self.datasets() if table_names is None else sorted(table_paths)
            )
        ]
        digest = hashlib.sha256(repr(fingerprints).encode()).hexdigest()[:16]
        return f"_seals/{'all' if table_names is None else 'some'}-{digest}"


def _list_datasets(spark: SparkSession, folder: str) -> Iterator[str]:
    for name in folders.list_subfolders(spark, folder):
        if name.endswith((tables.TABLE_SUFFIX, tables.DOCUMENT_SUFFIX)):
            yield name
        elif not name.startswith("_"):
            nested_datasets = _list_datasets(spark, folders.join(folder, name))
            yield from (folders.join(name, dataset) for dataset in nested_datasets)
