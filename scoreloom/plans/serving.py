"""Serving layer: build leaderboards, views, indexes and the hierarchy from the canonical tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators import (
    dimensions,
    documents,
    eval_views,
    headlines,
    hierarchy,
    indexes,
    leaderboards,
    model_views,
    nested_views,
    result_views,
)
from scoreloom.operators.relational import extend
from scoreloom.operators.skew import HotKeys
from scoreloom.plans.corpus import Corpus
from scoreloom.plans.curation import Curation
from scoreloom.plans.details import ALL_FACT_COLUMNS, REPRESENTATIVE_RUN
from scoreloom.plans.snapshots import CANONICAL_TABLES, CONTEXT_TABLES, Snapshot
from scoreloom.plans.tables import Shelf, Tables, reused_table, table
from scoreloom.runtime.threads import run_concurrently, shared_property


class Serving(Tables):
    """Tables derived from a corpus's fact and dimension tables, without reading raw records."""

    def __init__(self, corpus: Corpus):
        super().__init__(corpus.spark, corpus.shelf)
        self.corpus = corpus
        self.curation = corpus.curation

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        detail_columns: Iterable[str] = ALL_FACT_COLUMNS,
    ) -> "Serving":
        return cls(Corpus.open(spark, data_dir, detail_columns))

    @classmethod
    def of_snapshot(cls, snapshot: Snapshot, table_store: Shelf) -> "Serving":
        """Build the serving layer from a snapshot alone, without source data or saved stages."""
        names = [*CANONICAL_TABLES, *CONTEXT_TABLES]
        dfs = run_concurrently(
            snapshot.spark, *(partial(snapshot.read, name) for name in names)
        )
        dfs_by_name = {name: df.drop("snapshot_id") for name, df in zip(names, dfs)}
        curation = Curation(snapshot.spark, registry_dir=None, shelf=table_store)
        corpus = Corpus(
            None, curation, aggregator=dfs_by_name["account"].first().aggregator
        )
        for name, df in dfs_by_name.items():
            setattr(curation if hasattr(Curation, name) else corpus, name, df)

        corpus.facts = corpus.detailed_facts = corpus.documented_facts = (
            corpus.fact_table
        )
        corpus.appearances = corpus.described_appearances = corpus.benchmarks_dim
        benchmarks_df = corpus.benchmarks_dim.withColumnRenamed(
            "benchmark_key", "benchmark_id"
        )
        hierarchy_cols = (
            "benchmark_id display_name family_id family_name is_slice parent_id".split()
        )
        curation.categories = benchmarks_df.select(
            "benchmark_id", "category"
        ).distinct()
        curation.known_benchmarks = benchmarks_df.select(*hierarchy_cols).distinct()
        curation.benchmarks_with_families = curation.known_benchmarks
        return cls(corpus)

    # Leaderboards

    @reused_table
    def cells(self) -> DataFrame:
        """Score each cell, adding its representative ``run`` if the facts include those columns."""
        if not set(REPRESENTATIVE_RUN) <= set(self.corpus.details):
            return leaderboards.score_cells(self.corpus.facts)
        facts_df = extend(self.corpus.detailed_facts, run=result_views.RUN_STRUCT)
        return leaderboards.score_cells(facts_df, details=["run"])

    @table
    def ranked_cells(self) -> DataFrame:
        return leaderboards.with_positions(self.cells)

    @table
    def categorised_cells(self) -> DataFrame:
        return dimensions.with_category(*self.fetch("cells", "curation.categories"))

    @reused_table
    def cell_signals(self) -> DataFrame:
        return leaderboards.cell_signals(self.corpus.fact_table)

    @table
    def boards(self) -> DataFrame:
        return leaderboards.boards(self.cells)

    @table
    def primary_boards(self) -> DataFrame:
        return leaderboards.primary_boards(self.boards)

    @table
    def results_view(self) -> DataFrame:
        return result_views.results_view(
            *self.fetch(
                "ranked_cells",
                "cell_signals",
                "corpus.described_appearances",
                "corpus.models_dim",
                "corpus.metrics_dim",
            )
        )

    # Models

    @table
    def model_evidence(self) -> DataFrame:
        return model_views.summarise_evidence(self.corpus.detailed_facts)

    @table
    def model_top_scores(self) -> DataFrame:
        return model_views.get_top_scores(
            self.categorised_cells, self.curation.known_benchmarks
        )

    @table
    def models_view(self) -> DataFrame:
        return model_views.models_view(
            *self.fetch(
                "corpus.models_dim",
                "categorised_cells",
                "cell_signals",
                "model_evidence",
                "model_top_scores",
            )
        )

    # Evals

    @table
    def evals(self) -> DataFrame:
        return leaderboards.exclude_rollups(self.corpus.reported_benchmarks)

    @table
    def eval_scores(self) -> DataFrame:
        return eval_views.scores(
            self.evals, self.primary_boards, self.corpus.metrics_dim
        )

    @table
    def eval_signals(self) -> DataFrame:
        return eval_views.build_signal_summaries(*self.fetch("evals", "cell_signals"))

    @table
    def eval_subtasks(self) -> DataFrame:
        return eval_views.build_subtasks(self.corpus.facts)

    @table
    def eval_sources(self) -> DataFrame:
        facts_df = self.corpus.detailed_facts
        return eval_views.sources(self.evals, self.primary_boards, self.cells, facts_df)

    @table
    def evals_view(self) -> DataFrame:
        return eval_views.evals_view(
            *self.fetch(
                "eval_scores",
                "eval_signals",
                "eval_subtasks",
                "corpus.described_appearances",
            )
        )

    # Indexes

    @table
    def metric_groups(self) -> DataFrame:
        return indexes.metric_groups(self.corpus.facts, self.corpus.metrics_dim)

    @reused_table
    def board_headers(self) -> DataFrame:
        return indexes.board_headers(self.boards, self.metric_groups)

    @table
    def board_cells(self) -> DataFrame:
        return indexes.join_board_headers(
            self.cells, indexes.with_metric_order(self.board_headers)
        )

    @shared_property
    def hot_boards(self) -> HotKeys:
        return indexes.hot_boards(self.cells)

    @reused_table
    def comparison_index(self) -> DataFrame:
        return indexes.with_ranks(*self.fetch("board_cells", "hot_boards"))

    @table
    def comparison_entries(self) -> DataFrame:
        return documents.comparison_entries(self.comparison_index)

    @reused_table
    def labelled_comparison_entries(self) -> DataFrame:
        names = (
            "comparison_entries",
            "corpus.described_appearances",
            "corpus.composites_dim",
        )
        return documents.with_eval_labels(*self.fetch(*names))

    @reused_table
    def benchmark_appearances(self) -> DataFrame:
        return indexes.benchmark_appearances(
            *self.fetch("eval_scores", "curation.benchmarks_with_families")
        )

    @table
    def benchmark_index(self) -> DataFrame:
        return indexes.with_appearance_order(self.benchmark_appearances)

    # Hierarchy

    @table
    def roots(self) -> DataFrame:
        return hierarchy.roots(self.corpus.appearances)

    @table
    def family_roots(self) -> DataFrame:
        return hierarchy.with_family_key(self.roots, self.curation.canonical_composites)

    @table
    def hierarchy_benchmarks(self) -> DataFrame:
        return hierarchy.benchmarks(
            *self.fetch(
                "roots", "boards", "corpus.metrics_dim", "curation.registry_overrides"
            )
        )

    @reused_table
    def hierarchy_slices(self) -> DataFrame:
        return hierarchy.slices(
            *self.fetch("roots", "corpus.appearances", "cells", "corpus.facts")
        )

    @table
    def hierarchy_composites(self) -> DataFrame:
        return hierarchy.build_composites(
            *self.fetch(
                "corpus.composites_dim",
                "roots",
                "corpus.described_appearances",
                "eval_signals",
            )
        )

    @reused_table
    def family_composites(self) -> DataFrame:
        composites_df = self.hierarchy_composites
        return hierarchy.with_family_key(
            composites_df, self.curation.canonical_composites
        )

    @table
    def hierarchy_families(self) -> DataFrame:
        return hierarchy.build_families(
            self.family_composites,
            self.family_roots,
            self.curation.canonical_families,
            self.curation.registry_overrides,
        )

    @reused_table
    def benchmark_nodes(self) -> DataFrame:
        return documents.build_benchmark_nodes(
            *self.fetch(
                "hierarchy_benchmarks",
                "corpus.described_appearances",
                "eval_signals",
                "family_composites",
            )
        )

    @table
    def node_metrics(self) -> DataFrame:
        return documents.build_node_metrics(self.cells, self.corpus.metrics_dim)

    @table
    def cross_suite_index(self) -> DataFrame:
        return hierarchy.find_cross_suite_roots(self.family_roots)

    # Headlines

    @table
    def manifest(self) -> DataFrame:
        return headlines.manifest(
            *self.fetch(
                "corpus.facts", "corpus.appearances", "family_roots", "corpus.sources"
            )
        )

    @table
    def headline_reproducibility(self) -> DataFrame:
        return headlines.summarise_reproducibility(
            *self.fetch("corpus.documented_facts", "curation.categories")
        )

    @table
    def headline_signals(self) -> DataFrame:
        return headlines.summarise_signals(
            *self.fetch("cell_signals", "curation.categories")
        )

    @reused_table
    def rollups(self) -> DataFrame:
        return headlines.rollups(
            *self.fetch(
                "categorised_cells", "corpus.models_dim", "curation.known_benchmarks"
            )
        )

    @table
    def headline_rollups(self) -> DataFrame:
        return headlines.rank_rollups(self.rollups)

    # Nested views

    @reused_table
    def nested_results(self) -> DataFrame:
        return nested_views.results(
            *self.fetch(
                "results_view",
                "corpus.fact_table",
                "corpus.models_dim",
                "corpus.described_appearances",
                "corpus.composites_dim",
            )
        )

    @table
    def nested_models(self) -> DataFrame:
        return nested_views.models(
            *self.fetch(
                "models_view",
                "corpus.models_dim",
                "nested_results",
                "corpus.fact_table",
            )
        )

    @table
    def nested_organisation_scores(self) -> DataFrame:
        return nested_views.organisation_scores(self.corpus.fact_table)

    @table
    def leaderboard_rows(self) -> DataFrame:
        return nested_views.leaderboard_rows(self.nested_results)

    @table
    def nested_evals(self) -> DataFrame:
        return nested_views.evals(
            *self.fetch(
                "evals_view",
                "eval_sources",
                "boards",
                "leaderboard_rows",
                "corpus.described_appearances",
                "corpus.composites_dim",
                "corpus.metrics_dim",
            )
        )
