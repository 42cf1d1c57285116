"""Registry integrity issues that the warehouse tolerates but that curators should fix."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from scoreloom.functions import jsons
from scoreloom.functions.sql import Sql, case_when, quote
from scoreloom.functions.text import normalize_name
from scoreloom.operators.relational import (
    aggregate,
    extend,
    lookup,
    project,
    union_by_name,
)
from scoreloom.operators.resolution import ENTITY_TYPES, filter_active_aliases

# The table that holds the canonical ids of each entity type.
ENTITY_TABLES = {
    "model": "canonical_models",
    "benchmark": "canonical_benchmarks",
    "metric": "canonical_metrics",
    "org": "canonical_orgs",
    "harness": "eval_harnesses",
}

# The foreign key columns of each table, mapped to the tables they reference.
FOREIGN_KEYS = {
    "canonical_models": {
        "org_id": "canonical_orgs",
        "lineage_origin_org_id": "canonical_orgs",
        "root_model_id": "canonical_models",
        "parents": "canonical_models",
    },
    "canonical_benchmarks": {"parent_benchmark_id": "canonical_benchmarks"},
    "canonical_orgs": {"parent_org_id": "canonical_orgs"},
    "canonical_families": {
        "primary_benchmark_key": "canonical_benchmarks",
        "benchmark_ids": "canonical_benchmarks",
    },
    "canonical_composites": {"family_id": "canonical_families"},
}

_LIST_FOREIGN_KEY_EXPRS: dict[str, Sql] = {
    "parents": f"explode({jsons.array_at(jsons.parse('parents'), '$', 'struct<id:string>')}.id)",
    "benchmark_ids": f"explode({jsons.parse_string_array('benchmark_ids')})",
}


def _iter_foreign_key_references(
    load_table: Callable[[str], DataFrame],
) -> Iterator[DataFrame]:
    def select_references(table: str, column: str, target_table: Sql) -> DataFrame:
        return project(
            load_table(table),
            table_name=quote(table),
            column_name=quote(column),
            target_table=target_table,
            target_id=_LIST_FOREIGN_KEY_EXPRS.get(column, column),
            row_id="id",
        )

    for table, columns in FOREIGN_KEYS.items():
        for column, target_table in columns.items():
            yield select_references(table, column, quote(target_table))
    target_table_cases = (
        (f"entity_type = {quote(entity_type)}", quote(name))
        for entity_type, name in ENTITY_TABLES.items()
    )
    yield select_references(
        "entity_aliases", "canonical_id", case_when(target_table_cases)
    )


def find_dangling_references(load_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return the row count and smallest row id for each foreign key column and missing target id."""
    target_tables = (*ENTITY_TABLES.values(), "canonical_families")
    existing_ids = union_by_name(
        *(
            project(load_table(name), target_table=quote(name), target_id="id")
            for name in target_tables
        )
    )
    references = union_by_name(*_iter_foreign_key_references(load_table)).where(
        "target_table IS NOT NULL AND target_id <> ''"
    )
    return aggregate(
        lookup(references, existing_ids, ["target_table", "target_id"], "left_anti"),
        ["table_name", "column_name", "target_table", "target_id"],
        row_count="count(DISTINCT row_id)",
        first_row_id="min(row_id)",
    )


def find_ambiguous_aliases(aliases: DataFrame) -> DataFrame:
    """Find normalised aliases that map to multiple ids in one scope. Resolution uses the smallest."""
    normalised = extend(
        filter_active_aliases(aliases, ENTITY_TYPES),
        normal_form=normalize_name("raw_value"),
    )
    return aggregate(
        normalised.where("normal_form <> ''"),
        ["entity_type", "source_config", "normal_form"],
        alias_count="count(*)",
        id_count="count(DISTINCT canonical_id)",
        winning_id="min(canonical_id)",
        last_id="max(canonical_id)",
    ).where("id_count > 1")
