"""Per-model aggregates and the models view."""

from pyspark.sql import DataFrame

from scoreloom.functions import ids, metrics
from scoreloom.functions.categories import CATEGORIES
from scoreloom.functions.sql import (
    case_when,
    collect_ordered_list,
    quote,
    collect_sorted_set,
    struct,
)
from scoreloom.operators.leaderboards import SIGNAL_COUNTS
from scoreloom.operators.relational import (
    aggregate,
    lookup,
    project,
    fill_null_arrays,
    fill_null_counts,
)

CATEGORY_COUNTS = {
    f"{category.lower()}_count": f"count_if(category = {quote(category)})"
    for category in CATEGORIES
}


def summarise_evidence(facts: DataFrame) -> DataFrame:
    """Aggregate each model's evaluators, libraries, setup counts and latest evaluation."""
    library = struct(name="library_name", version="library_version")
    # The distinct count groups by setup first, which also mitigates skew from hot model keys.
    return aggregate(
        facts.where("model_key IS NOT NULL"),
        ["model_key"],
        evidence_count="count(*)",
        variant_count="count(DISTINCT xxhash64(setup))",
        missing_config_count="count_if(NOT (has_temperature AND has_top_p AND has_max_tokens))",
        evaluator_count="bigint(size(collect_set(org_id)))",
        evaluator_names=collect_sorted_set("org_raw"),
        parties=collect_sorted_set("party"),
        libraries=collect_sorted_set(
            f"IF(coalesce(library_name, library_version) IS NULL, NULL, {library})"
        ),
        latest_at="max(evaluated_at)",
        latest_source="max(IF(evaluated_at IS NULL OR org_raw IS NULL, NULL,"
        " (evaluated_at, org_raw))).org_raw",
    )


def get_top_scores(categorised_cells: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Return each model's best cell per category. Scores are compared without normalisation."""
    candidate = struct(
        signed=metrics.score_sort_key(),
        eval_route=ids.eval_route(),
        metric_key="metric_key",
        benchmark_id="benchmark_key",
        score="score",
    )
    best_cells = aggregate(
        categorised_cells, ["model_key", "category"], best=f"min({candidate})"
    )
    with_names = lookup(
        best_cells.select("model_key", "category", "best.*"),
        benchmarks.select("benchmark_id", "display_name"),
        ["benchmark_id"],
    )
    return project(
        with_names,
        "model_key",
        "category",
        "eval_route",
        "metric_key",
        benchmark_name="coalesce(display_name, benchmark_id)",
        score="score",
    )


def models_view(
    models_dim: DataFrame,
    categorised_cells: DataFrame,
    cell_signals: DataFrame,
    model_evidence: DataFrame,
    model_top_scores: DataFrame,
) -> DataFrame:
    """Build one row per model with coverage, scores, signal summaries, evidence and top scores."""
    coverage = aggregate(
        categorised_cells,
        ["model_key"],
        evaluations_count="count(*)",
        benchmarks_count="count(DISTINCT benchmark_key)",
        verification_ratio="count_if(coverage <> 'self') / count(*)",
        score_min="min(score)",
        score_max="max(score)",
        score_avg="avg(score)",
        **CATEGORY_COUNTS,
    )
    signals = aggregate(
        cell_signals,
        ["model_key"],
        reproducibility_status=case_when(
            [("bool_and(has_gap)", "'missing'"), ("bool_or(has_gap)", "'partial'")],
            "'complete'",
        ),
        completeness_avg="avg(completeness_score)",
        **SIGNAL_COUNTS,
    )
    top_score = struct(
        "category", "eval_route", "metric_key", "benchmark_name", "score"
    )
    top_scores = aggregate(
        model_top_scores,
        ["model_key"],
        top_scores=collect_ordered_list(top_score, "category"),
    )

    view = project(
        models_dim,
        "model_key",
        "developer",
        model_route=ids.url_encode("model_key"),
        model_name="display_name",
    )
    for summary_df in (coverage, signals, model_evidence, top_scores):
        view = view.join(summary_df, "model_key", "left")
    count_cols = [
        "evaluations_count",
        "benchmarks_count",
        *CATEGORY_COUNTS,
        *SIGNAL_COUNTS,
    ]
    return fill_null_arrays(fill_null_counts(view, count_cols), ["top_scores"])
