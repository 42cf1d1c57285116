"""Named tables that are defined once, computed on first use and kept where the plan says."""

from collections.abc import Callable, Collection
from functools import partial, wraps
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from scoreloom.runtime.scratch import ZSTD_OPTIONS, store
from scoreloom.runtime.session import apply_runtime_defaults
from scoreloom.runtime.threads import run_concurrently, shared_property

TableDefinition = Callable[[], DataFrame]

_LARGE_TABLES = (
    "results",
    "staged_results",
    "facts",
    "fact_table",
    "cells",
    "nested_results",
)


class Shelf:
    """Where tables are kept. This one stores reused tables for the life of the application.

    ``also_reused`` names further tables that a particular job reads several times.
    """

    def __init__(self, also_reused: Collection[str] = ()):
        self.also_reused = also_reused

    def keep(self, name: str, define: TableDefinition, reused: bool) -> DataFrame:
        if not reused and name not in self.also_reused:
            return define()
        return store(define(), name, ZSTD_OPTIONS if name in _LARGE_TABLES else None)


class Tables:
    """A group of related tables, each a property marked with ``table`` or ``reused_table``."""

    def __init__(self, spark: SparkSession, shelf: Shelf | None = None):
        self.spark = apply_runtime_defaults(spark)
        self.shelf = shelf or Shelf()

    def fetch(self, *names: str) -> list:
        """Several properties by their (dotted) names; stored tables are computed side by side."""
        return run_concurrently(
            self.spark, *(partial(attrgetter(name), self) for name in names)
        )


def _table_property(
    method: Callable[[Tables], DataFrame], reused: bool
) -> shared_property:
    @wraps(method)
    def get(tables: Tables) -> DataFrame:
        return tables.shelf.keep(method.__name__, partial(method, tables), reused)

    return shared_property(get)


def table(method: Callable[[Tables], DataFrame]) -> shared_property:
    """A table that stays a lazy plan, so Spark optimises it together with what reads it."""
    return _table_property(method, reused=False)


def reused_table(method: Callable[[Tables], DataFrame]) -> shared_property:
    """A table that is read several times, and therefore computed once and stored."""
    return _table_property(method, reused=True)
