"""Leaderboards and the cell, model and eval views served to the front end."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.sql import quote
from scoreloom.jobs.common import DEFAULT_SNAPSHOT_ID, output_snapshot, select_columns
from scoreloom.operators import eval_views, leaderboards, model_views
from scoreloom.operators.relational import aggregate, union_by_name
from scoreloom.plans.corpus import Corpus
from scoreloom.plans.curation import Curation
from scoreloom.plans.details import (
    CELLS,
    EVIDENCE,
    MODEL_NAMES,
    REPRESENTATIVE_RUN,
    SIGNALS,
    SLICES,
)
from scoreloom.plans.serving import Serving
from scoreloom.plans.snapshots import NESTED_VIEWS
from scoreloom.plans.tables import Shelf
from scoreloom.runtime.threads import run_concurrently
from scoreloom.sources.records import read_records


def leaderboard_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts to one score per composite, model, benchmark and metric, and rank models."""
    return select_columns(
        Serving.open(spark, data_dir, CELLS).ranked_cells,
        """composite_slug model_key benchmark_key metric_key fact_count score coverage record_path
        result_idx metric_unit lower_is_better position total percentile""",
    )


def cell_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four quality signals from facts to leaderboard cells."""
    facts = Corpus.open(spark, data_dir, SIGNALS).fact_table
    return leaderboards.cell_signals(facts).drop("coverage")


def results_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write every cell with its routes, signals, display context and representative run."""
    details = CELLS + SIGNALS + MODEL_NAMES + REPRESENTATIVE_RUN
    serving = Serving.open(spark, data_dir, details)
    snapshot = output_snapshot(spark, output_dir, snapshot_id)
    return select_columns(
        snapshot.write("results_view", serving.results_view, keys_from=serving.cells),
        """composite_slug model_key benchmark_key metric_key score position fact_count eval_route
        metric_route model_route developer metric_name category family_id parent_id
        is_summary_score evaluated_at source_info run_setup""",
    )


def models_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write every model with its coverage, scores, signal summaries, evidence and top scores."""
    view_df = Serving.open(
        spark, data_dir, CELLS + SIGNALS + MODEL_NAMES + EVIDENCE
    ).models_view
    return select_columns(
        output_snapshot(spark, output_dir, snapshot_id).write("models_view", view_df),
        """model_key evaluations_count benchmarks_count verification_ratio score_min score_max
        score_avg general_count reasoning_count agentic_count safety_count knowledge_count gap_count
        reproducibility_status completeness_avg multi_source_count first_party_only_count
        variant_checked cross_party_checked variant_divergent cross_party_divergent""",
    )


def model_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise who evaluated each model, with which tools and setups, and how recently."""
    return model_views.summarise_evidence(
        Corpus.open(spark, data_dir, EVIDENCE).cleaned_results
    )


def model_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's best score in every benchmark category."""
    return Serving.open(spark, data_dir, CELLS).model_top_scores


def evals_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write every eval with its primary metric, best and worst model, signals and card."""
    view_df = Serving.open(spark, data_dir, CELLS + SIGNALS + SLICES).evals_view
    return select_columns(
        output_snapshot(spark, output_dir, snapshot_id).write("evals_view", view_df),
        """composite_slug benchmark_key metrics_count primary_metric models_count lower_is_better
        avg_score avg_score_norm top_score worst_score best_model worst_model""",
    )


def eval_signal_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the four signals for each eval, on its primary metric."""
    return select_columns(
        Serving.open(spark, data_dir, SIGNALS).eval_signals,
        """composite_slug benchmark_key results_total gap_count completeness_avg multi_source_count
        first_party_only_count first_party_count third_party_count collaborative_count
        third_party_ratio variant_checked cross_party_checked variant_divergent
        cross_party_divergent""",
    )


def eval_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each eval's leaderboard to one row per model, containing all of its metrics."""
    return eval_views.build_score_matrix(Serving.open(spark, data_dir, CELLS).cells)


def eval_subtasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each eval down by subject slice, with model counts and top scores per metric."""
    serving = Serving.open(spark, data_dir, [*SLICES, "score", "lower_is_better"])
    return eval_views.with_subtask_counts(serving.eval_subtasks)


def eval_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each eval's evaluators and the locations of its per-sample result files."""
    return select_columns(
        Serving.open(spark, data_dir, [*CELLS, "instance_file_path"]).eval_sources,
        """composite_slug benchmark_key evaluator_names parties url_count sample_urls
        models_with_instances""",
    )


def nested_serving_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write the serving views that nest annotations, cards and full leaderboards in their rows.

    Returns the row count and leaderboard cell count of each written view.
    """
    reused_tables = (
        "fact_table",
        "described_appearances",
        "models_dim",
        "categories",
        "evals_view",
    )
    table_store = Shelf(also_reused=reused_tables)
    serving = Serving(
        Corpus(
            read_records(spark, data_dir), Curation(spark, data_dir, shelf=table_store)
        )
    )
    serving.corpus.detailed_facts = serving.corpus.fact_table
    snapshot = output_snapshot(spark, output_dir, snapshot_id)
    cell_count_exprs = {
        "nested_results": "1",
        "nested_models": "evaluations_count",
        "nested_evals": "aggregate(leaderboard_rows.metrics_present, 0L, (sum, n) -> sum + n)",
        "nested_organisation_scores": "0",
    }

    def write_view(view: str) -> DataFrame:
        view_df = getattr(serving, view)
        return aggregate(
            snapshot.write(
                view, view_df, keys_from=view_df if view == "nested_results" else None
            ),
            [],
            view_name=quote(NESTED_VIEWS[view].name),
            row_count="count(*)",
            cell_count=f"coalesce(sum({cell_count_exprs[view]}), 0)",
            snapshot_id=snapshot.id.literal,
        )

    return union_by_name(
        *run_concurrently(spark, *(partial(write_view, view) for view in NESTED_VIEWS))
    )
