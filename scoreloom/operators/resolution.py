"""Resolve raw names to canonical ids using the registry's aliases.

Resolution runs on the distinct raw names of each source rather than on every result. The resolved
names are then joined back to the results, with one join per group of entity types.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from scoreloom.functions.sql import case_when, is_in, quote, struct
from scoreloom.functions.text import normalize_name
from scoreloom.operators.relational import (
    aggregate,
    extend,
    lookup,
    project,
    union_by_name,
    unpivot,
)
from scoreloom.operators.results import RESULT_KEY, result_rows
from scoreloom.operators.sieve import Sieve
from scoreloom.operators.skew import HotKeys
from scoreloom.runtime.session import hot_group_rows
from scoreloom.runtime.sizing import broadcast_if_small, fits_broadcast

ENTITY_TYPES = ("model", "benchmark", "metric", "org", "harness")

# Materialised lookup tables of resolved names, keyed by the entity types that each one resolves.
NameLookups = Mapping[tuple[str, ...], DataFrame]

# Entity types whose names are highly correlated, so combining them barely increases cardinality.
_ENTITY_TYPE_GROUPS = (("model",), ("benchmark", "metric"), ("org", "harness"))

_MATCH_KEY = ("entity_type", "choice", "scope", "spelling")

# Match priority, lowest value first: exact matches take precedence over normalised ones, and
# within each, a source-specific alias takes precedence over a general one.
_EXACT, _NORMALISED, _GENERAL = 0, 2, 1


def filter_active_aliases(aliases: DataFrame, entity_types: Sequence[str]) -> DataFrame:
    return aliases.where(
        f"status = 'active' AND canonical_id IS NOT NULL AND {is_in('entity_type', entity_types)}"
    )


def _build_alias_index(aliases: DataFrame, entity_types: Sequence[str]) -> DataFrame:
    """Map each match key to a single canonical id, taking the smallest if there are several."""
    scope_priority = f"IF(source_config IS NULL, {_GENERAL}, 0)"
    entries = unpivot(
        filter_active_aliases(aliases, entity_types),
        ["entity_type", "coalesce(source_config, '') AS scope", "canonical_id"],
        [
            {"choice": f"{_EXACT} + {scope_priority}", "spelling": "raw_value"},
            {
                "choice": f"{_NORMALISED} + {scope_priority}",
                "spelling": normalize_name("raw_value"),
            },
        ],
    )
    return aggregate(
        entries.where("trim(spelling) <> ''"), _MATCH_KEY, target="min(canonical_id)"
    )


def _prune_match_attempts(
    attempts: DataFrame, aliases: DataFrame, entity_types: Sequence[str]
) -> DataFrame:
    """Before a shuffle join, prune source-specific attempts for sources with no aliases."""
    if fits_broadcast(aliases):
        return attempts
    source_scopes = project(
        filter_active_aliases(aliases, entity_types), scope="source_config"
    )
    general_scope = project(aliases.sparkSession.range(1), scope="''")
    return Sieve.of(source_scopes.union(general_scope), "scope").split(attempts)[0]


def resolve(
    raw_names: DataFrame, aliases: DataFrame, entity_types: Sequence[str]
) -> DataFrame:
    """Add ``TYPE_id`` and ``TYPE_strategy`` to distinct rows of ``source_config`` and ``TYPE_raw``.

    A blank or unknown name gets a null id and the strategy 'no_match'.
    """
    columns = raw_names.columns
    normalised = extend(
        raw_names,
        **{
            f"{entity_type}_normal": normalize_name(f"{entity_type}_raw")
            for entity_type in entity_types
        },
    )
    attempts = (
        dict(
            zip(
                _MATCH_KEY,
                (
                    quote(entity_type),
                    str(match_priority + scope_priority),
                    scope,
                    name_column,
                ),
            )
        )
        for entity_type in entity_types
        for match_priority, name_column in (
            (_EXACT, f"{entity_type}_raw"),
            (_NORMALISED, f"{entity_type}_normal"),
        )
        for scope_priority, scope in ((0, "source_config"), (_GENERAL, "''"))
    )
    pruned_attempts = _prune_match_attempts(
        unpivot(normalised, columns, attempts), aliases, entity_types
    )
    candidates = lookup(
        pruned_attempts, _build_alias_index(aliases, entity_types), _MATCH_KEY
    )

    match = struct("choice", "target")
    best_matches, output_columns = {}, {}
    for entity_type in entity_types:
        best_matches[entity_type] = (
            f"min(IF(entity_type = {quote(entity_type)} AND target IS NOT NULL, {match}, NULL))"
        )
        output_columns[f"{entity_type}_id"] = f"{entity_type}.target"
        output_columns[f"{entity_type}_strategy"] = case_when(
            [
                (f"{entity_type} IS NULL", "'no_match'"),
                (f"{entity_type}.choice < {_NORMALISED}", "'exact'"),
            ],
            otherwise="'normalized'",
        )
    return project(
        aggregate(candidates, columns, **best_matches), *columns, **output_columns
    )


def raw_name_key(entity_types: Sequence[str]) -> list[str]:
    return ["source_config", *(f"{entity_type}_raw" for entity_type in entity_types)]


def resolve_raw_names(
    results: DataFrame, aliases: DataFrame, entity_types: Sequence[str]
) -> DataFrame:
    """Return ``result_count``, ids and strategies for each combination of source and raw names."""
    name_counts = aggregate(
        results, raw_name_key(entity_types), result_count="count(*)"
    )
    return resolve(name_counts, aliases, entity_types)


def group_entity_types(entity_types: Sequence[str]) -> list[list[str]]:
    """Group the entity types that are most efficiently resolved together."""
    groups = (
        [entity_type for entity_type in group if entity_type in entity_types]
        for group in _ENTITY_TYPE_GROUPS
    )
    return list(filter(None, groups))


def join_lookup(
    results: DataFrame, name_lookup: DataFrame, entity_types: Sequence[str]
) -> DataFrame:
    """Join a materialised name lookup to the results: broadcast it if small, else salt hot keys."""
    hot_keys = HotKeys.of_lookup(
        name_lookup, raw_name_key(entity_types), "result_count"
    )
    resolved_names = broadcast_if_small(name_lookup.drop("result_count"), name_lookup)
    return hot_keys.lookup(results, resolved_names, RESULT_KEY)


def join_lookups(results: DataFrame, name_lookups: NameLookups) -> DataFrame:
    """Join several name lookups. Those too large to broadcast share one shuffle where possible."""
    large_lookups = {
        group: table
        for group, table in name_lookups.items()
        if not fits_broadcast(table)
    }
    if len(large_lookups) > 1:
        first_lookup, *other_lookups = large_lookups.values()
        hot_sources = HotKeys.of_lookup(first_lookup, ["source_config"], "result_count")
        if all(_is_cheap_to_replicate(table, hot_sources) for table in other_lookups):
            results = _join_by_source(results, large_lookups, hot_sources)
            name_lookups = {
                group: table
                for group, table in name_lookups.items()
                if group not in large_lookups
            }
    for group, table in name_lookups.items():
        results = join_lookup(results, table, group)
    return results


def _is_cheap_to_replicate(name_lookup: DataFrame, hot_sources: HotKeys) -> bool:
    """Check that the lookup, replicated per source salt, has no more rows than the results."""
    if hot_sources.table is None:
        return True
    is_cheap = "sum(_shares) <= sum(result_count)"
    return (
        aggregate(hot_sources.with_shares(name_lookup), [], are_few=is_cheap)
        .first()
        .are_few
    )


def _join_by_source(
    results: DataFrame, name_lookups: NameLookups, hot_sources: HotKeys
) -> DataFrame:
    """Co-partition the results and lookups by source, then run all joins within those partitions.

    A hot source is salted by the first lookup's join key, and a hot join key is further salted by
    result key. The source's rows in the other lookups are replicated to each of its partitions.
    """
    n_partitions = int(results.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (first_group, first_lookup), *other_lookups = name_lookups.items()
    first_key = raw_name_key(first_group)
    partition_columns = ["_share", "_task"]
    hot_keys = HotKeys.of_lookup(first_lookup, first_key, "result_count")

    def with_partition_id(rows: DataFrame) -> DataFrame:
        partition_id = f"int(pmod(hash(source_config) + _share, {n_partitions}))"
        return extend(rows, _task=partition_id).drop("result_count")

    def with_salted_partition_id(rows: DataFrame) -> DataFrame:
        return with_partition_id(
            hot_sources.salted(rows, [*first_key, "_salt"], "_share")
        )

    rows = with_salted_partition_id(
        hot_keys.salted(results, RESULT_KEY, "_salt")
    ).repartitionById(n_partitions, "_task")
    for group, table in other_lookups:
        replicated_lookup = _partition_lookup(
            with_partition_id(hot_sources.copied(table, "_share")), n_partitions
        )
        rows = lookup(
            rows, replicated_lookup, raw_name_key(group), within=partition_columns
        )
    salted_lookup = _partition_lookup(
        with_salted_partition_id(hot_keys.copied(first_lookup, "_salt")), n_partitions
    )
    rows = lookup(rows, salted_lookup, first_key, within=["_salt", *partition_columns])
    return rows.drop("_salt", *partition_columns)


def _partition_lookup(name_lookup: DataFrame, n_partitions: int) -> DataFrame:
    """Partition a lookup by ``_task``.

    If every partition fits in a task, hint a shuffle hash join to avoid sorting the results.
    """
    partition_sizes = aggregate(name_lookup, ["_task"], size="count(*)")
    all_fit = partition_sizes.where(
        f"size > {hot_group_rows(name_lookup.sparkSession)}"
    ).isEmpty()
    return name_lookup.repartitionById(n_partitions, "_task").hint(
        "shuffle_hash" if all_fit else "merge"
    )


def count_unresolved_names(
    records: DataFrame, aliases: DataFrame, entity_types: Sequence[str]
) -> DataFrame:
    """Count unresolved results per entity type and raw name, as ``miss_count``."""

    def resolve_group(group: list[str]) -> DataFrame:
        resolved = resolve_raw_names(
            result_rows(records, raw_name_key(group)), aliases, group
        )
        return unpivot_entity_types(resolved, group, "result_count")

    names = union_by_name(*map(resolve_group, group_entity_types(entity_types)))
    unresolved = names.where("canonical_id IS NULL AND trim(raw_name) <> ''")
    return aggregate(
        unresolved, ["entity_type", "raw_name"], miss_count="sum(result_count)"
    )


def unpivot_entity_types(
    resolved: DataFrame, entity_types: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot each entity type into a row of ``entity_type``, ``raw_name`` and ``canonical_id``."""
    projections = (
        {
            "entity_type": quote(entity_type),
            "raw_name": f"{entity_type}_raw",
            "canonical_id": f"{entity_type}_id",
        }
        for entity_type in entity_types
    )
    return unpivot(resolved, id_columns, projections)
