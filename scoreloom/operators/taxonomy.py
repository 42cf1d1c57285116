"""Build the benchmark taxonomy: parent-slice relationships, placeholder parents and families."""

from pyspark.sql import DataFrame

from scoreloom.errors import TaxonomyConflictError
from scoreloom.functions import jsons, labels
from scoreloom.functions.sql import null_if_empty
from scoreloom.operators import overrides as curated
from scoreloom.operators.relational import (
    aggregate,
    extend,
    lookup,
    project,
    union_by_name,
    collect_distinct_elements,
    with_group_aggregates,
)

# Registry columns that describe a benchmark and are passed through the steps below.
_DESCRIPTIVE_COLUMNS = (
    "display_name",
    "description",
    "dataset_repo",
    "parent_benchmark_id",
    "tags",
    "metadata",
    "review_status",
)


def with_stems(benchmarks: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add the ``stem`` that each registry benchmark shares with its variants."""
    # Exploding each id into its prefixes turns matching patterns like 'old_*' into an equi-join.
    prefixes = "transform(sequence(0, length(id)), size -> concat(left(id, size), '*'))"
    patterns = project(
        benchmarks, "id", subject=f"explode(array_append({prefixes}, id))"
    )
    matched_overrides = lookup(
        patterns, curated.get_overrides_by_kind(overrides, "stem"), ["subject"], "inner"
    )
    replacements = aggregate(matched_overrides, ["id"], replacement="min(replacement)")
    return project(
        benchmarks.join(replacements, "id", "left"),
        *_DESCRIPTIVE_COLUMNS,
        benchmark_id="id",
        stem=labels.normalize_stem(
            f"coalesce(replacement, {labels.strip_variant_suffixes('id')})"
        ),
        overridden="replacement IS NOT NULL",
    )


def with_parents(stemmed_benchmarks: DataFrame, overrides: DataFrame) -> DataFrame:
    """Set the parent of siblings to their stem, unless one has a different curated parent."""
    promotions = project(
        curated.get_overrides_by_kind(overrides, "promote"),
        benchmark_id="subject",
        promoted="true",
    )
    grouped = with_group_aggregates(
        lookup(stemmed_benchmarks, promotions, ["benchmark_id"]),
        ["stem", "promoted"],
        are_siblings="count(*) > 1 AND bool_and(coalesce(parent_benchmark_id = stem, true))",
    )
    parent = "IF(promoted, NULL, IF(are_siblings, stem, parent_benchmark_id))"
    return extend(
        grouped,
        parent_id=parent,
        is_slice=f"coalesce({parent} <> benchmark_id, false)",
        changed=f"NOT ({parent} <=> parent_benchmark_id)",
        tags=jsons.parse_string_array("tags"),
    ).drop("promoted", "are_siblings")


def build_placeholder_parents(benchmarks: DataFrame, overrides: DataFrame) -> DataFrame:
    """Build parents missing from the registry, deriving names and tags from their children."""
    children = project(
        benchmarks.where("parent_id IS NOT NULL"),
        "display_name",
        "tags",
        benchmark_id="parent_id",
    ).join(benchmarks.select("benchmark_id"), "benchmark_id", "left_anti")
    # The common prefix of the lexicographic min and max is the common prefix of all names.
    common_prefix = labels.common_prefix("min(display_name)", "max(display_name)")
    children = with_group_aggregates(
        children,
        ["benchmark_id"],
        prefix=f"IF(count(display_name) > 1, {common_prefix}, '')",
    )
    parents = aggregate(
        children,
        ["benchmark_id", "prefix"],
        member_count="count(*)",
        ends_inside_word=f"bool_or({labels.prefix_splits_word('display_name', 'prefix')})",
    )
    with_titles = extend(
        curated.with_acronyms(
            parents, "split(benchmark_id, '-')", overrides.where("kind = 'acronym'")
        ),
        title=labels.prefix_to_title("prefix", "ends_inside_word"),
    )
    name = f"IF(length(title) > 1, title, {labels.stem_to_title('benchmark_id', 'acronyms')})"
    with_names = project(with_titles, "benchmark_id", "member_count", display_name=name)
    return with_names.join(
        collect_distinct_elements(children, ["benchmark_id"], ["tags"]), "benchmark_id"
    )


def union_with_placeholders(
    benchmarks: DataFrame, placeholder_parents: DataFrame
) -> DataFrame:
    """Union the registry benchmarks with the placeholder parents, which are never slices."""
    registered = project(
        benchmarks, "benchmark_id", "parent_id", "is_slice", *_DESCRIPTIVE_COLUMNS
    )
    placeholders = project(
        placeholder_parents, "benchmark_id", "display_name", "tags", is_slice="false"
    )
    return union_by_name(
        extend(registered, is_phantom="false"), extend(placeholders, is_phantom="true")
    ).drop("parent_benchmark_id")


def explode_family_benchmarks(families: DataFrame) -> DataFrame:
    """Return one row per curated family and benchmark that it lists."""
    return project(
        families,
        family_id="id",
        family_name=f"coalesce({null_if_empty('display_name')}, id)",
        benchmark_id=f"explode(array_distinct({jsons.parse_string_array('benchmark_ids')}))",
    )


def resolve_family_assignments(families: DataFrame) -> DataFrame:
    """Pick the lowest family id per listed benchmark and count its assignments in ``claims``."""
    return aggregate(
        explode_family_benchmarks(families),
        ["benchmark_id"],
        curated_id="min(family_id)",
        curated_name="min_by(family_name, family_id)",
        claims="int(count(*))",
    )


def with_families(benchmarks: DataFrame, families: DataFrame) -> DataFrame:
    """Add each benchmark's family. Slices inherit it; unlisted benchmarks form their own."""
    with_anchor_ids = extend(
        benchmarks, anchor_id="IF(is_slice, parent_id, benchmark_id)"
    )
    top_level = project(
        benchmarks.where("NOT is_slice"),
        anchor_id="benchmark_id",
        top_id="benchmark_id",
        top_name="coalesce(display_name, benchmark_id)",
    )
    assignments = resolve_family_assignments(families).withColumnRenamed(
        "benchmark_id", "anchor_id"
    )
    joined = lookup(
        lookup(with_anchor_ids, assignments, ["anchor_id"]), top_level, ["anchor_id"]
    )
    return extend(
        joined,
        family_id="coalesce(curated_id, top_id, benchmark_id)",
        family_name="coalesce(curated_name, top_name, display_name, benchmark_id)",
        claims="coalesce(claims, 0)",
    ).drop("curated_id", "curated_name", "top_id", "top_name")


def require_unique_assignments(assignments: DataFrame, key_column: str) -> None:
    """Raise if the registry assigns a key more than once, which would double-count its facts."""
    conflicts = (
        assignments.where("claims > 1").select(key_column).orderBy(key_column).take(3)
    )
    if conflicts:
        names = [row[key_column] for row in conflicts]
        raise TaxonomyConflictError(
            f"the registry claims a {key_column} more than once: {names}"
        )
