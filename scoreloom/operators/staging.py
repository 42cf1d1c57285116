"""Assign each result the keys used to compare it with other results.

A key is the canonical id if the name resolves and the raw name otherwise, so results that are
missing from the registry are retained. All keys are computed on two lookup tables of distinct
raw names, so the results themselves are joined only twice.
"""

from pyspark.sql import DataFrame

from scoreloom.functions import ids
from scoreloom.functions.sql import case_when, quote
from scoreloom.operators import composites, lineage, resolution
from scoreloom.operators.relational import (
    aggregate,
    extend,
    lookup,
    project,
    with_group_aggregates,
)
from scoreloom.operators.results import RESULT_KEY

# The source that republishes third-party scores and flags those self-reported by developers.
AGGREGATOR_SOURCE = "score-hub"

# Result columns consumed by staging.
STAGING_INPUTS = (
    "source_config",
    "model_raw",
    "benchmark_raw",
    "metric_raw",
    "raw_verified",
)

_MODEL_ENTITY_TYPES = ("model",)
_SUBJECT_ENTITY_TYPES = ("benchmark", "metric")

# Result columns used to build the two name lookup tables.
MODEL_INPUTS = tuple(resolution.raw_name_key(_MODEL_ENTITY_TYPES))
SUBJECT_INPUTS = (*resolution.raw_name_key(_SUBJECT_ENTITY_TYPES), "score")

IS_PROPORTION = "score >= 0 AND score <= 1"

IDENTITY_COLUMNS = ("model_key", "benchmark_key", "slice_key", "metric_key")


def resolve_models(
    results: DataFrame, aliases: DataFrame, source_assignments: DataFrame
) -> DataFrame:
    """Resolve each source's raw model names to ids and add the source's composite."""
    resolved = resolution.resolve_raw_names(results, aliases, _MODEL_ENTITY_TYPES)
    return composites.with_composite(resolved, source_assignments)


def with_model_keys(models: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``model_key``, which is shared by all variants and quantisations of a model."""
    with_roots = lineage.with_root(models, roots)
    return extend(with_roots, model_key="coalesce(root_id, model_raw)").drop(
        "root_id", "hops"
    )


def resolve_subjects(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve each source's distinct (benchmark, metric) name pairs to ids and keys."""
    pairs = aggregate(
        results,
        resolution.raw_name_key(_SUBJECT_ENTITY_TYPES),
        result_count="count(*)",
        any_share=f"bool_or({IS_PROPORTION})",
    )
    return extend(
        resolution.resolve(pairs, aliases, _SUBJECT_ENTITY_TYPES),
        benchmark_key="coalesce(benchmark_id, benchmark_raw)",
        metric_key="coalesce(metric_id, metric_raw)",
    )


def with_subject_context(subjects: DataFrame) -> DataFrame:
    """Add corpus-wide attributes to each pair returned by ``resolve_subjects``.

    ``slice_key`` is set when several names (ignoring case) resolve to one benchmark; each name is
    a slice of it. ``scored_as_share`` is true if the benchmark and metric have any score in [0, 1].
    """
    with_slice_flag = with_group_aggregates(
        subjects,
        ["benchmark_id"],
        is_sliced="benchmark_id IS NOT NULL"
        " AND min(lower(benchmark_raw)) <> max(lower(benchmark_raw))",
    )
    keyed = subjects.where("benchmark_key IS NOT NULL AND metric_key IS NOT NULL")
    proportion_flags = aggregate(
        keyed, ["benchmark_key", "metric_key"], scored_as_share="bool_or(any_share)"
    )
    return extend(
        lookup(with_slice_flag, proportion_flags, ["benchmark_key", "metric_key"]),
        slice_key="IF(is_sliced, lower(benchmark_raw), NULL)",
    ).drop("is_sliced", "any_share")


def with_keys(
    results: DataFrame,
    models: DataFrame,
    subjects: DataFrame,
    aggregator: str = AGGREGATOR_SOURCE,
    extra_lookups: resolution.NameLookups | None = None,
) -> DataFrame:
    """Add the keys, the reporting ``party`` and the comparability ``group_id`` to results.

    ``models`` and ``subjects`` are the materialised outputs of ``with_model_keys`` and
    ``with_subject_context``. A record's self-declared independence is not trusted: a score is
    first-party only if the aggregator flags it as an unverified developer report.
    ``extra_lookups`` are additional name lookup tables to join in the same step.
    """
    keyed = resolution.join_lookups(
        results,
        {
            _MODEL_ENTITY_TYPES: models,
            _SUBJECT_ENTITY_TYPES: subjects,
            **(extra_lookups or {}),
        },
    )
    is_self_reported = f"source_config = {quote(aggregator)} AND raw_verified = 'false'"
    return extend(
        keyed,
        party=f"IF({is_self_reported}, 'first_party', 'third_party')",
        group_id=ids.group_id("model_key", "benchmark_key", "slice_key", "metric_key"),
    )


def diff_fact_keys(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the old keys, new keys and change type of each result in either fact table."""
    old_keys = {f"old_{key}": key for key in IDENTITY_COLUMNS}
    old = project(old_facts, *RESULT_KEY, **old_keys, was_fact="true")
    new = project(new_facts, *RESULT_KEY, *IDENTITY_COLUMNS, is_fact="true")
    keys_match = " AND ".join(
        f"{old_key} <=> {key}" for old_key, key in old_keys.items()
    )
    change_type = case_when(
        [
            ("was_fact IS NULL", "'added'"),
            ("is_fact IS NULL", "'removed'"),
            (keys_match, "'unchanged'"),
        ],
        otherwise="'rekeyed'",
    )
    joined = old.join(new, list(RESULT_KEY), "full")
    return project(
        joined, *RESULT_KEY, *old_keys, *IDENTITY_COLUMNS, change=change_type
    )
