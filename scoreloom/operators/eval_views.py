"""Per-eval views. An eval is one benchmark within a composite."""

from pyspark.sql import DataFrame

from scoreloom.functions import ids, metrics
from scoreloom.functions.sql import (
    Sql,
    coalesce_array,
    collect_ordered_list,
    collect_sorted_set,
    struct,
)
from scoreloom.operators import cards, leaderboards
from scoreloom.operators.comparability import filter_comparable_facts
from scoreloom.operators.leaderboards import BOARD_KEY, EVAL_KEY, SIGNAL_COUNTS
from scoreloom.operators.relational import (
    aggregate,
    extend,
    lookup,
    project,
    top_n_per_group,
    fill_null_arrays,
    with_group_aggregates,
    fill_null_counts,
)
from scoreloom.operators.results import RESULT_KEY

MAX_SAMPLE_URLS = 5


def _join_to_evals(evals: DataFrame, *dfs: DataFrame) -> DataFrame:
    for df in dfs:
        evals = evals.join(df, list(EVAL_KEY), "left")
    return evals


def scores(
    evals: DataFrame, primary_boards: DataFrame, canonical_metrics: DataFrame
) -> DataFrame:
    """Join each eval to its primary board's statistics and add the mean normalised to the registry range."""
    metric_ranges = project(
        canonical_metrics,
        "min_score",
        "max_score",
        primary_metric="id",
        metric_name="display_name",
    )
    normalised_boards = extend(
        lookup(primary_boards, metric_ranges, ["primary_metric"]),
        avg_score_norm="try_divide(avg_score - min_score, max_score - min_score)",
    )
    return fill_null_counts(
        _join_to_evals(evals, normalised_boards), ["metrics_count", "models_count"]
    )


def build_signal_summaries(evals: DataFrame, cell_signals: DataFrame) -> DataFrame:
    """Aggregate each eval's signals over the cells of its primary board."""
    per_board = aggregate(
        cell_signals,
        BOARD_KEY,
        models_count="count(*)",
        completeness_avg="avg(completeness_score)",
        third_party_ratio="count_if(coverage <> 'self') / count(*)",
        **SIGNAL_COUNTS,
    )
    primary = leaderboards.primary_boards(per_board).drop(
        "metrics_count", "primary_metric"
    )
    summaries = _join_to_evals(
        evals, primary.withColumnRenamed("models_count", "results_total")
    )
    return fill_null_counts(summaries, ["results_total", *SIGNAL_COUNTS])


def build_score_matrix(cells: DataFrame) -> DataFrame:
    """Return one row per eval and model, with a map from metric key to score."""
    cells = leaderboards.exclude_rollups(cells)
    model_scores = aggregate(
        cells,
        [*EVAL_KEY, "model_key"],
        scores="map_from_entries(sort_array(collect_list((metric_key, score))))",
        metrics_present="int(count(*))",
    )
    return lookup(
        model_scores,
        aggregate(cells, EVAL_KEY, column_keys=collect_sorted_set("metric_key")),
        EVAL_KEY,
    )


def build_subtasks(facts: DataFrame) -> DataFrame:
    """Return one row per eval and slice, with each metric's model count and best individual score."""
    slice_facts = leaderboards.exclude_rollups(filter_comparable_facts(facts)).where(
        "slice_key IS NOT NULL"
    )
    per_metric = aggregate(
        slice_facts,
        [*EVAL_KEY, "slice_key", "metric_key"],
        slice_name="min(benchmark_raw)",
        models_count="count(DISTINCT model_key)",
        lower_is_better="bool_or(lower_is_better)",
        top_score="IF(bool_or(lower_is_better), min(score), max(score))",
    )
    metric_struct = struct("metric_key", "models_count", "lower_is_better", "top_score")
    return aggregate(
        per_metric,
        [*EVAL_KEY, "slice_key"],
        slice_name="min(slice_name)",
        metrics=f"sort_array(collect_list({metric_struct}))",
    )


def with_subtask_counts(subtasks: DataFrame) -> DataFrame:
    return with_group_aggregates(subtasks, EVAL_KEY, subtasks_count="count(*)")


def sources(
    evals: DataFrame, primary_boards: DataFrame, cells: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return each eval with its primary board's evaluators and a sample of its instance file URLs."""
    evaluators = aggregate(
        filter_comparable_facts(facts),
        BOARD_KEY,
        evaluator_names=collect_sorted_set("org_raw"),
        parties=collect_sorted_set("party"),
    ).join(
        project(primary_boards, *EVAL_KEY, metric_key="primary_metric"), list(BOARD_KEY)
    )

    result_urls = project(facts, *RESULT_KEY, url="instance_file_path").where(
        "url IS NOT NULL"
    )
    cell_urls = cells.select(*EVAL_KEY, "model_key", *RESULT_KEY).join(
        result_urls, list(RESULT_KEY)
    )
    url_counts = aggregate(
        cell_urls,
        EVAL_KEY,
        url_count="count(DISTINCT url)",
        models_with_instances="count(DISTINCT model_key)",
    )
    first_urls = top_n_per_group(
        cell_urls.select(*EVAL_KEY, "url").distinct(),
        EVAL_KEY,
        ["url"],
        MAX_SAMPLE_URLS,
    )
    sample_urls = aggregate(first_urls, EVAL_KEY, sample_urls=collect_sorted_set("url"))

    eval_sources = _join_to_evals(
        evals, evaluators.drop("metric_key"), url_counts, sample_urls
    )
    eval_sources = fill_null_arrays(
        eval_sources, ["evaluator_names", "parties", "sample_urls"]
    )
    return fill_null_counts(eval_sources, ["url_count", "models_with_instances"])


def _card_struct() -> Sql:
    """Build the card struct, nested by section. Arrays are never null, so consumers need no null checks."""

    def field_expr(section: str, field: str) -> Sql:
        column = cards.card_column_name(section, field)
        return coalesce_array(column) if field in cards.LIST_FIELDS else column

    sections = {
        section: struct(**{field: field_expr(section, field) for field in fields})
        for section, fields in cards.CARD_SECTIONS.items()
    }
    return struct(
        **sections,
        possible_risks=coalesce_array("risks"),
        flagged_fields="flagged_fields",
        generated_by="generated_by",
    )


def evals_view(
    eval_scores: DataFrame,
    signal_summaries: DataFrame,
    subtasks: DataFrame,
    appearances: DataFrame,
) -> DataFrame:
    """Return one row per eval with its primary board, signal summary, subtasks, hierarchy fields and card."""
    subtask_struct = struct("slice_key", "slice_name", "metrics")
    nested_subtasks = aggregate(
        subtasks, EVAL_KEY, subtasks=collect_ordered_list(subtask_struct, "slice_key")
    )
    eval_metadata = project(
        appearances,
        *EVAL_KEY,
        "family_id",
        "family_name",
        "category",
        "is_slice",
        "has_card",
        benchmark_name="display_name",
        parent_id="IF(is_slice, parent_id, NULL)",
        card=_card_struct(),
    )
    return extend(
        _join_to_evals(eval_scores, signal_summaries, nested_subtasks, eval_metadata),
        eval_route=ids.eval_route(),
        subtasks=coalesce_array("subtasks"),
        is_summary_score=metrics.is_summary_score("primary_metric", "is_slice"),
    )
