"""Analytics jobs: trends, approximate statistics and models trained on the corpus."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs.common import resolve_output_dir, select_columns
from scoreloom.operators import (
    fuzzy,
    history,
    prediction,
    ratings,
    resolution,
    sketches,
    trends,
)
from scoreloom.operators.leaderboards import CELL_KEY, score_cells
from scoreloom.operators.prediction import IS_HELD_OUT, ScoreModel
from scoreloom.operators.results import result_rows
from scoreloom.operators.uncertainty import MARGIN_INPUTS, compute_rank_ranges
from scoreloom.plans.corpus import Corpus
from scoreloom.plans.details import CELLS, KEYS
from scoreloom.plans.serving import Serving
from scoreloom.runtime.scratch import store
from scoreloom.sinks.tables import write_table
from scoreloom.sources.records import read_records


def approx_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of models, benchmark names and their pairs, per source and overall."""
    columns = ["source_config", "model_raw", "evaluation_name"]
    return sketches.estimate_distinct_counts(
        result_rows(read_records(spark, data_dir), columns)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per benchmark metric to show spread and saturation."""
    return sketches.estimate_score_quantiles(
        Corpus.open(spark, data_dir, KEYS).cleaned_results
    )


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registry aliases within edit distance 2 of each unresolved model or benchmark name."""
    corpus = Corpus.open(spark, data_dir)
    entity_types = ["model", "benchmark"]
    aliases = corpus.curation.entity_aliases
    unresolved = resolution.count_unresolved_names(
        corpus.records, aliases, entity_types
    )
    return fuzzy.suggest_aliases(unresolved, aliases, entity_types)


def score_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each leaderboard's running best scores by model release date, and when each was beaten."""
    serving = Serving.open(spark, data_dir, CELLS)
    return trends.score_frontier(*serving.fetch("cells", "curation.canonical_models"))


def benchmark_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rank agreement between a composite's benchmarks over their shared models."""
    serving = Serving.open(spark, data_dir, CELLS)
    return trends.benchmark_agreement(serving.cells, serving.primary_boards)


def backfill_score_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: str = "2025-02",
    last_month: str = "2026-07",
) -> DataFrame:
    """Backfill every leaderboard score with the range of monthly snapshots in which it was valid.

    Each snapshot includes the records retrieved before the first day of its month, except the last,
    which includes all records. Writes the ``score_history`` table.
    """
    months = history.Months.between(first_month, last_month)
    staged = Corpus.open(spark, data_dir, [*CELLS, "retrieved_at"]).staged_results
    history_df = history.score_history(staged, months)
    output_path = resolve_output_dir(spark, output_dir)
    return write_table(
        history_df, output_path, "score_history", [*CELL_KEY, "valid_from"]
    )


def rank_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's best and worst possible rank given the reported error margins."""
    facts = Corpus.open(spark, data_dir, CELLS + MARGIN_INPUTS).facts
    return compute_rank_ranges(
        store(score_cells(facts, details=MARGIN_INPUTS), "cells")
    )


def model_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all models on a common scale, adjusting for competitor strength on each leaderboard."""
    observations = ratings.build_board_observations(
        Serving.open(spark, data_dir, CELLS).ranked_cells
    )
    return ratings.fit_model_strengths(store(observations, "standings"))


def predict_missing_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict missing scores and return its predictions for held-out cells.

    The model is saved to ``output_dir``; reload it with ``ScoreModel.load`` to score other pairs.
    """
    output_path = resolve_output_dir(spark, output_dir)
    cells = prediction.filter_predictable_cells(
        Serving.open(spark, data_dir, CELLS).cells
    )
    ScoreModel.train(cells.where(f"NOT ({IS_HELD_OUT})")).save(output_path)
    predictions = ScoreModel.load(spark, output_path).predict(cells.where(IS_HELD_OUT))
    return select_columns(
        predictions.withColumnRenamed("score", "actual"),
        "composite_slug model_key benchmark_key metric_key actual baseline predicted",
    )
