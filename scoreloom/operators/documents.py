"""Build nested JSON document entries from flat index rows.

A document has one entry per key regardless of data volume. For entries with nested lists that
grow with the corpus, these functions return serialised JSON fragments for each nesting level
(see ``sinks.fragments``).
"""

from pyspark.sql import DataFrame

from scoreloom.functions import ids, jsons, metrics
from scoreloom.functions.categories import DEFAULT_CATEGORY
from scoreloom.functions.sql import (
    Sql,
    null_if_empty,
    coalesce_array,
    collect_ordered_map,
    quote,
    collect_sorted_set,
    struct,
)
from scoreloom.operators.hierarchy import TAG_LISTS
from scoreloom.operators.leaderboards import BOARD_KEY, EVAL_KEY, exclude_rollups
from scoreloom.operators.metric_metadata import with_metric_name
from scoreloom.operators.relational import aggregate, extend, lookup, project
from scoreloom.sinks.fragments import by_number, opening, values, with_is_first

# Signal counts grouped into the three summary structs exposed at every level of the warehouse.
SUMMARY_STRUCTS: dict[str, Sql] = {
    "reproducibility_summary": struct("results_total", "gap_count", "completeness_avg"),
    "provenance_summary": struct(
        "results_total",
        "multi_source_count",
        "first_party_only_count",
        source_type_distribution=struct(
            first_party="first_party_count",
            third_party="third_party_count",
            collaborative="collaborative_count",
        ),
    ),
    "comparability_summary": struct(
        "results_total",
        "variant_checked",
        "cross_party_checked",
        "variant_divergent",
        "cross_party_divergent",
    ),
}

_NULLABLE_SUMMARY_STRUCTS = {
    name: f"IF(results_total IS NULL, NULL, {summary})"
    for name, summary in SUMMARY_STRUCTS.items()
}
_TAGS_STRUCT = struct(**{name: coalesce_array(name) for name in TAG_LISTS})

_JSON_LIST_SUFFIX = "']}'"

# Index section -> (entry key column, items expression, control total field, score field).
_SECTION_ITEMS = {
    "evals": ("eval_route", "flatten(metrics.scores)", "rank", "score"),
    "by_model": (
        "model_route",
        "flatten(transform(map_values(evals), e -> map_values(e)))",
        "rank",
        "score",
    ),
    "benchmarks": ("benchmark_key", "appearances", "models_count", "top_score"),
}


def comparison_entries(comparison: DataFrame) -> DataFrame:
    """Aggregate the comparison index to one row per eval, with its metric and score counts."""
    return aggregate(
        comparison.where("row_order = 1"),
        ["eval_route", *EVAL_KEY],
        primary_metric="min_by(metric_key, (-total, metric_key))",
        metric_count="count(*)",
        score_count="sum(total)",
    )


def with_eval_labels(
    entries: DataFrame, appearances: DataFrame, composites: DataFrame
) -> DataFrame:
    """Add labels to ``comparison_entries`` rows. Rollups are not evals, so they stay unlabelled."""
    composite_names = composites.select("composite_slug", "composite_name")
    labels = project(
        lookup(exclude_rollups(appearances), composite_names, ["composite_slug"]),
        *EVAL_KEY,
        label="struct(*)",
    )
    return project(
        lookup(entries, labels, EVAL_KEY),
        "eval_route",
        "label.composite_slug",
        "label.composite_name",
        "label.benchmark_key",
        "label.display_name",
        category=f"coalesce(label.category, {quote(DEFAULT_CATEGORY)})",
        family_id="label.family_id",
        family_name="label.family_name",
        parent_id="IF(label.is_slice, label.parent_id, NULL)",
        is_slice="label.is_slice IS TRUE",
        is_summary_score=metrics.is_summary_score("primary_metric", "label.is_slice"),
        metric_count="metric_count",
        score_count="score_count",
    )


def build_comparison_fragments(
    entries: DataFrame, comparison: DataFrame, models: DataFrame | None = None
) -> list[DataFrame]:
    """Build JSON fragments per eval: the ``entries`` columns, then ordered metrics and scores.

    If ``models`` is given, its columns other than ``model_key`` are added to each score.
    """
    scores = comparison
    score_fields = ["row_order", "model_route", "model_key", "score", "rank"]
    if models is not None:
        scores = lookup(comparison, models, ["model_key"])
        score_fields += [name for name in models.columns if name != "model_key"]
    metric_struct = struct(
        "metric_order",
        "metric_route",
        "metric_key",
        "metric_name",
        "metric_group",
        "group_order",
        "metric_unit",
        "lower_is_better",
        "total",
    )
    metric_sort_key = by_number("metric_order")
    row_sort_key = by_number("row_order")
    return [
        values(
            entries,
            "eval_route",
            [],
            opening(struct(*entries.columns), "'metrics'"),
            _JSON_LIST_SUFFIX,
        ),
        values(
            comparison.where("row_order = 1"),
            "eval_route",
            [metric_sort_key],
            opening(metric_struct, "'scores'"),
            _JSON_LIST_SUFFIX,
            is_first="metric_order = 1",
        ),
        values(
            scores,
            "eval_route",
            [metric_sort_key, row_sort_key],
            jsons.to_text(struct(*score_fields)),
            is_first="row_order = 1",
        ),
    ]


def build_peer_fragments(comparison: DataFrame) -> list[DataFrame]:
    """Build JSON fragments for each model's rankings, keyed by eval and then by metric.

    Routes are used directly as JSON keys because they need no escaping.
    """
    rankings = comparison.select(
        "model_route", "eval_route", "metric_route", "score", "rank", "total"
    )
    models = comparison.select("snapshot_id", "model_route").distinct()
    evals = rankings.select("model_route", "eval_route").distinct()
    ranking_json = jsons.to_text(struct("score", "rank", "total"))
    return [
        values(
            models,
            "model_route",
            [],
            opening(struct(*models.columns), "'evals'", "{"),
            "'}}'",
        ),
        values(
            with_is_first(evals, ["model_route"], "eval_route"),
            "model_route",
            ["eval_route"],
            """concat('"', eval_route, '":{')""",
            "'}'",
            is_first="is_first",
        ),
        values(
            with_is_first(rankings, ["model_route", "eval_route"], "metric_route"),
            "model_route",
            ["eval_route", "metric_route"],
            f"""concat('"', metric_route, '":', {ranking_json})""",
            is_first="is_first",
        ),
    ]


def build_benchmark_fragments(
    benchmark_index: DataFrame, composites: DataFrame | None = None
) -> list[DataFrame]:
    """Build JSON fragments for each benchmark and the ordered list of composites that report it.

    Composite names are included if ``composites`` is given.
    """
    composite_cols = ["composite_slug"]
    if composites is not None:
        composite_cols.append("composite_name")
        benchmark_index = lookup(
            benchmark_index, composites.select(*composite_cols), ["composite_slug"]
        )
    benchmark_struct = struct(
        "snapshot_id",
        "benchmark_key",
        "benchmark_name",
        "family_id",
        "family_name",
        "is_slice",
        "parent_id",
        "appearance_count",
    )
    appearance_struct = struct(
        *composite_cols,
        "primary_metric",
        "metric_name",
        "metric_unit",
        "lower_is_better",
        "models_count",
        "avg_score",
        "top_score",
        eval_route=ids.eval_route(),
    )
    is_first = "appearance_order = 1"
    first_appearances = benchmark_index.where(is_first)
    return [
        values(
            first_appearances,
            "benchmark_key",
            [],
            opening(benchmark_struct, "'appearances'"),
            _JSON_LIST_SUFFIX,
        ),
        values(
            benchmark_index,
            "benchmark_key",
            ["composite_slug"],
            jsons.to_text(appearance_struct),
            is_first=is_first,
        ),
    ]


def entry_totals(section: str, entries: DataFrame) -> DataFrame:
    """Compute control totals per loaded index entry for reconciliation with the flat tables."""
    key_col, items_expr, control_field, score_field = _SECTION_ITEMS[section]
    metric_struct = struct(
        **{
            name: f"metric.{name}"
            for name in ("metric_route", "metric_group", "group_order")
        },
        leader="get(metric.scores, 0).model_route",
    )
    metric_cols = (
        {"metrics": f"transform(metrics, metric -> {metric_struct})"}
        if section == "evals"
        else {}
    )
    return project(
        project(entries, entry_key=key_col, items=items_expr, **metric_cols),
        "entry_key",
        *metric_cols,
        section=quote(section),
        item_count="bigint(size(items))",
        control_total=f"aggregate(items.{control_field}, 0L, (total, n) -> total + n)",
        score_min=f"array_min(items.{score_field})",
        score_max=f"array_max(items.{score_field})",
    )


def _overall_and_by_category(block: Sql) -> Sql:
    """Return an aggregate expression that splits ``block`` into overall and per-category values.

    Expects one input row per scope.
    """
    by_scope = collect_ordered_map("scope", block)
    return struct(
        overall=f"{by_scope}['overall']",
        by_category=f"map_filter({by_scope}, (name, block) -> name <> 'overall')",
    )


def build_reproducibility_block(headline: DataFrame) -> DataFrame:
    """Aggregate the reproducibility headline statistics into a single entry."""
    total_cols = ["total_triples", "gap_triples", "agentic_triples", "gap_rate"]
    missing_by_field = collect_ordered_map(
        "field", struct("missing_count", "missing_rate")
    )
    scope_stats = aggregate(
        headline, ["scope", *total_cols], missing_fields=missing_by_field
    )
    block = struct(*total_cols, "missing_fields")
    return aggregate(scope_stats, [], reproducibility=_overall_and_by_category(block))


def build_signal_blocks(headline: DataFrame) -> DataFrame:
    """Aggregate the completeness, provenance and comparability statistics into a single entry."""
    blocks = {
        "completeness": struct(
            "results_total", "completeness_avg", "completeness_min", "completeness_max"
        ),
        "provenance": SUMMARY_STRUCTS["provenance_summary"],
        "comparability": SUMMARY_STRUCTS["comparability_summary"],
    }
    return aggregate(
        extend(headline, results_total="total_cells"),
        [],
        **{name: _overall_and_by_category(block) for name, block in blocks.items()},
    )


def build_benchmark_nodes(
    benchmarks: DataFrame,
    appearances: DataFrame,
    summaries: DataFrame,
    family_composites: DataFrame,
) -> DataFrame:
    """Return each root benchmark in the hierarchy with its family key and ``node`` struct.

    The struct excludes the nested metric and slice lists.
    """
    appearance_attrs = appearances.select(
        *EVAL_KEY, "family_id", "category", "has_card", *TAG_LISTS
    )
    roots = benchmarks.drop("metrics")
    for attrs_df in (appearance_attrs, summaries):
        roots = roots.join(attrs_df, list(EVAL_KEY), "left")
    node_struct = struct(
        "benchmark_key",
        "display_name",
        "family_id",
        "category",
        "has_card",
        "promoted",
        "headline_metric",
        eval_route=f"IF(results_total IS NULL, NULL, {ids.eval_route()})",
        tags=_TAGS_STRUCT,
        **_NULLABLE_SUMMARY_STRUCTS,
    )
    family_lookup = family_composites.select("family_key", "composite_slug")
    return lookup(
        project(roots, *EVAL_KEY, node=node_struct), family_lookup, ["composite_slug"]
    )


def build_node_metrics(cells: DataFrame, canonical_metrics: DataFrame) -> DataFrame:
    """Build the metric struct displayed in the hierarchy for each leaderboard."""
    leaderboards = aggregate(
        cells, BOARD_KEY, models_count="count(*)", sources=collect_sorted_set("org_raw")
    )
    metric_struct = struct(
        key="metric_key",
        display_name=f"coalesce({null_if_empty('metric_name')}, metric_key)",
        models_count="models_count",
        sources="sources",
    )
    return project(
        with_metric_name(leaderboards, canonical_metrics),
        *BOARD_KEY,
        shown=metric_struct,
    )


def build_family_fragments(
    families: DataFrame,
    family_composites: DataFrame,
    nodes: DataFrame,
    node_metrics: DataFrame,
    slices: DataFrame,
) -> list[DataFrame]:
    """Build JSON fragments for each family's benchmark nodes, with their metrics and slices.

    Nodes are nested under the key named by the family's ``layout``. Only the 'composites' layout
    has a nesting level for composites; in the other layouts a family has a single composite.
    """
    family_struct = struct(
        "snapshot_id",
        "family_key",
        "family_name",
        "category",
        "layout",
        "evals_count",
        "primary_composite",
        "primary_benchmark",
        tags=_TAGS_STRUCT,
        **_NULLABLE_SUMMARY_STRUCTS,
    )
    composite_struct = struct(
        "composite_slug",
        "composite_name",
        "category",
        "evals_count",
        tags=_TAGS_STRUCT,
        **_NULLABLE_SUMMARY_STRUCTS,
    )
    composite_layout_keys = families.where("layout = 'composites'").select("family_key")
    composites = lookup(
        family_composites, composite_layout_keys, ["family_key"], "left_semi"
    )
    slice_struct = struct(
        "slice_id", "display_name", "origin", "is_bare_stem", "metrics", "sources"
    )

    def build_list_fragments(
        position: int, df: DataFrame, order_col: str, item_expr: Sql
    ) -> DataFrame:
        node_items = lookup(
            df, nodes.select(*EVAL_KEY, "family_key"), EVAL_KEY, "inner"
        )
        flagged_items = with_is_first(node_items, EVAL_KEY, order_col)
        path = [*EVAL_KEY, f"'{position}'", order_col]
        return values(
            flagged_items,
            "family_key",
            path,
            jsons.to_text(item_expr),
            is_first="is_first",
        )

    return [
        values(
            families,
            "family_key",
            [],
            opening(family_struct, "layout"),
            _JSON_LIST_SUFFIX,
        ),
        values(
            with_is_first(composites, ["family_key"], "composite_slug"),
            "family_key",
            ["composite_slug"],
            opening(composite_struct, "'benchmarks'"),
            _JSON_LIST_SUFFIX,
            is_first="is_first",
        ),
        values(
            with_is_first(nodes, ["composite_slug"], "benchmark_key"),
            "family_key",
            EVAL_KEY,
            opening("node", "'metrics'"),
            _JSON_LIST_SUFFIX,
            is_first="is_first",
        ),
        build_list_fragments(1, node_metrics, "metric_key", "shown"),
        values(nodes, "family_key", [*EVAL_KEY, "'2'"], quote('],"slices":[')),
        build_list_fragments(3, slices, "slice_id", slice_struct),
    ]
