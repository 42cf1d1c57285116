"""Build each level of the navigation hierarchy: slices, root benchmarks, composites and families."""

from pyspark.sql import DataFrame

from scoreloom.functions import ids, jsons, labels
from scoreloom.functions.categories import DEFAULT_CATEGORY
from scoreloom.functions.sql import (
    case_when,
    null_if_empty,
    quote,
    collect_sorted_set,
    struct,
    string_array,
)
from scoreloom.operators import overrides as curated
from scoreloom.operators.leaderboards import EVAL_KEY, SIGNAL_COUNTS
from scoreloom.operators.metric_metadata import with_metric_name
from scoreloom.operators.relational import (
    aggregate,
    extend,
    first_row_per_group,
    lookup,
    project,
    union_by_name,
    collect_distinct_elements,
    fill_null_arrays,
    with_group_aggregates,
    fill_null_counts,
)

# Candidate names for a benchmark's headline metric, in priority order.
HEADLINE_METRICS = (
    "overall",
    "mean win rate",
    "mean score",
    "score",
    "accuracy",
    "exact match",
    "exact_match",
    "win rate",
    "elo",
    "rank",
    "pass@1",
    "f1",
    "mean",
)

TAG_LISTS = ("domains", "languages", "tasks")

# Aggregations that roll signal summaries up to the next hierarchy level. Nulls are ignored.
_SIGNAL_AGGREGATES = {
    **{name: f"sum({name})" for name in ("results_total", *SIGNAL_COUNTS)},
    "completeness_avg": "try_divide(sum(completeness_avg * results_total),"
    " sum(IF(completeness_avg IS NULL, NULL, results_total)))",
}


def roots(appearances: DataFrame) -> DataFrame:
    """Return the root (top-level) benchmarks of each composite.

    A parent that is not an eval has no results to display, so its slices are ``promoted`` to roots.
    """
    is_eval = f"has_facts AND NOT {labels.is_rollup('benchmark_key')}"
    non_eval_parents = project(
        appearances.where(f"NOT is_slice AND NOT ({is_eval})"),
        "composite_slug",
        parent_id="benchmark_key",
        under_shell="true",
    )
    flagged = lookup(appearances, non_eval_parents, ["composite_slug", "parent_id"])
    top_level = flagged.where(f"IF(is_slice, under_shell, {is_eval})")
    return project(top_level, *EVAL_KEY, "display_name", promoted="is_slice")


def benchmarks(
    roots_df: DataFrame,
    boards: DataFrame,
    canonical_metrics: DataFrame,
    overrides: DataFrame,
) -> DataFrame:
    """Return each root benchmark with its display name, metrics and headline metric."""
    normalised_name = (
        f"lower(trim(coalesce({null_if_empty('metric_name')}, metric_key)))"
    )
    prioritised_boards = extend(
        with_metric_name(boards, canonical_metrics),
        preference=f"array_position({string_array(HEADLINE_METRICS)}, {normalised_name})",
    )
    preferred_metric = (
        "max_by(metric_key, IF(preference > 0, (-preference, metric_key), NULL))"
    )
    eval_metrics = aggregate(
        prioritised_boards,
        EVAL_KEY,
        metrics=f"sort_array(collect_list({struct('metric_key', 'models_count')}))",
        headline_metric=f"coalesce({preferred_metric}, min_by(metric_key, (-models_count, metric_key)))",
    )
    named_roots = project(
        curated.with_pretty_name(roots_df, "benchmark_key", overrides),
        *EVAL_KEY,
        "promoted",
        display_name="IF(display_name IN ('', benchmark_key), pretty_name, display_name)",
    )
    return fill_null_arrays(
        named_roots.join(eval_metrics, list(EVAL_KEY), "left"), ["metrics"]
    )


def slices(
    roots_df: DataFrame, appearances: DataFrame, cells: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the slices under each root: its child benchmarks and its per-subject slices."""
    agg_exprs = {
        "metrics": collect_sorted_set("metric_key"),
        "sources": collect_sorted_set("org_raw"),
    }
    children = appearances.where("parent_id IS NOT NULL").join(
        aggregate(cells, EVAL_KEY, **agg_exprs), list(EVAL_KEY), "left"
    )
    child_slices = project(
        fill_null_arrays(children, agg_exprs),
        "composite_slug",
        "display_name",
        *agg_exprs,
        slice_id="benchmark_key",
        benchmark_key="parent_id",
        origin="'sibling'",
    )
    subject_slices = aggregate(
        facts.where("slice_key IS NOT NULL AND metric_key IS NOT NULL"),
        [*EVAL_KEY, "slice_key"],
        display_name="min(benchmark_raw)",
        origin="'cut'",
        **agg_exprs,
    ).withColumnRenamed("slice_key", "slice_id")
    deduped = first_row_per_group(
        child_slices.unionByName(subject_slices),
        [*EVAL_KEY, "slice_id"],
        ["origin = 'cut'"],
    )
    root_slices = lookup(deduped, roots_df.select(*EVAL_KEY), EVAL_KEY, "left_semi")
    return extend(root_slices, is_bare_stem="slice_id = benchmark_key")


def build_composites(
    composites_dim: DataFrame,
    roots_df: DataFrame,
    appearances: DataFrame,
    signal_summaries: DataFrame,
) -> DataFrame:
    """Return each composite with the most common category, merged tags and aggregated signals of its roots."""
    root_metadata = roots_df.select(*EVAL_KEY).join(
        appearances.select(*EVAL_KEY, "category", *TAG_LISTS), list(EVAL_KEY)
    )
    # Only evals have a signal summary, so only they count towards the most common category.
    per_category = aggregate(
        root_metadata.join(signal_summaries, list(EVAL_KEY), "left"),
        ["composite_slug", "category"],
        benchmark_count="count(*)",
        votes="count(results_total)",
        first_voter="min(IF(results_total IS NULL, NULL, benchmark_key))",
        **_SIGNAL_AGGREGATES,
    )
    totals = aggregate(
        per_category,
        ["composite_slug"],
        benchmark_count="sum(benchmark_count)",
        category="min_by(category, IF(votes > 0, (-votes, first_voter), NULL))",
        **_SIGNAL_AGGREGATES,
    )
    tags = collect_distinct_elements(root_metadata, ["composite_slug"], TAG_LISTS)
    rolled_up = (
        composites_dim.select("composite_slug", "composite_name", "evals_count")
        .join(totals, "composite_slug", "left")
        .join(tags, "composite_slug", "left")
    )
    return extend(
        fill_null_arrays(fill_null_counts(rolled_up, ["benchmark_count"]), TAG_LISTS),
        category=f"coalesce(category, {quote(DEFAULT_CATEGORY)})",
    )


def with_family_key(df: DataFrame, canonical_composites: DataFrame) -> DataFrame:
    """Add the ``family_key`` of each row's composite, falling back to the composite slug."""
    composite_families = project(
        canonical_composites, composite_slug="id", family_key=null_if_empty("family_id")
    )
    family_key = "coalesce(family_key, composite_slug)"
    return extend(
        lookup(df, composite_families, ["composite_slug"]), family_key=family_key
    )


def _select_primary_benchmarks(
    family_roots: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Select each family's primary benchmark: the override, else the family key match, else the lowest key."""
    primary_overrides = project(
        curated.get_overrides_by_kind(overrides, "primary"),
        "replacement",
        family_key="subject",
    )
    preferred_benchmark = "max(IF(benchmark_key = coalesce(replacement, family_key), benchmark_key, NULL))"
    return aggregate(
        lookup(family_roots, primary_overrides, ["family_key"]),
        ["family_key"],
        primary_benchmark=f"coalesce({preferred_benchmark}, min(IF(replacement IS NULL, benchmark_key, NULL)))",
    )


def build_families(
    family_composites: DataFrame,
    family_roots: DataFrame,
    canonical_families: DataFrame,
    overrides: DataFrame,
) -> DataFrame:
    """Return each family that has a root, with its layout, primary benchmark and aggregated signals."""
    totals = aggregate(
        family_composites,
        ["family_key"],
        composite_count="count(*)",
        benchmark_count="sum(benchmark_count)",
        evals_count="sum(evals_count)",
        first=f"min({struct('composite_slug', 'composite_name', 'category')})",
        **_SIGNAL_AGGREGATES,
    )
    registry_families = project(
        canonical_families,
        family_key="id",
        curated_name=f"coalesce({null_if_empty('display_name')}, id)",
        curated_category=f"coalesce({null_if_empty('category')}, 'other')",
    )
    family_tags = union_by_name(
        family_composites.select("family_key", *TAG_LISTS),
        project(
            canonical_families,
            family_key="id",
            domains=jsons.parse_string_array("tags"),
        ),
    )
    joined = (
        totals.join(_select_primary_benchmarks(family_roots, overrides), "family_key")
        .join(
            collect_distinct_elements(family_tags, ["family_key"], TAG_LISTS),
            "family_key",
        )
        .join(registry_families, "family_key", "left")
    )
    layout = case_when(
        [
            ("composite_count > 1", "'composites'"),
            ("benchmark_count = 1", "'standalone_benchmarks'"),
        ],
        otherwise="'benchmarks'",
    )
    return extend(
        joined,
        layout=layout,
        family_name="coalesce(curated_name, first.composite_name)",
        category="coalesce(curated_category, first.category)",
        primary_composite="IF(composite_count > 1, first.composite_slug, NULL)",
    ).drop("first", "curated_name", "curated_category")


def find_cross_suite_roots(family_roots: DataFrame) -> DataFrame:
    """Return the roots whose benchmark appears in two or more families."""
    roots_with_counts = with_group_aggregates(
        family_roots, ["benchmark_key"], family_count="count(DISTINCT family_key)"
    )
    return project(
        roots_with_counts.where("family_count > 1"),
        "benchmark_key",
        "composite_slug",
        "family_key",
        "family_count",
        is_home="family_key = benchmark_key",
        eval_route=ids.eval_route(),
    )
