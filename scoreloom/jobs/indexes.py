"""Jobs that build the index documents and headline statistics."""

from itertools import starmap

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs.common import DEFAULT_SNAPSHOT_ID, output_snapshot, select_columns
from scoreloom.operators import indexes
from scoreloom.operators.documents import entry_totals
from scoreloom.operators.relational import union_by_name, with_scalar_columns
from scoreloom.plans import documents, index_documents
from scoreloom.plans.corpus import Corpus
from scoreloom.plans.delivery import IngestBatch
from scoreloom.plans.details import (
    CELLS,
    DOCUMENTATION,
    KIND,
    MODEL_NAMES,
    PARTY_FLAG,
    SIGNALS,
    SLICES,
    SOURCE,
)
from scoreloom.plans.serving import Serving


def metric_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each benchmark's metrics into display groups such as capability, cost and latency."""
    corpus = Corpus.open(spark, data_dir, KIND)
    return indexes.metric_groups(corpus.cleaned_results, corpus.metrics_dim).drop(
        "metric_name"
    )


def comparison_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write every eval's leaderboards as JSON, with shared ranks for ties, and return the cells.

    This job does not read cards or the taxonomy, so its entries omit the labels written by
    ``comparison_labels`` and the build jobs.
    """
    serving = Serving.open(spark, data_dir, CELLS + KIND)
    snapshot = output_snapshot(spark, output_dir, snapshot_id)
    return select_columns(
        documents.write_comparison_index(serving, snapshot, labelled=False),
        """eval_route metric_route model_route score lower_is_better rank total row_order
        metric_group metric_order""",
    )


def comparison_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write the comparison index with display labels, and return the labels for each entry."""
    serving = Serving.open(spark, data_dir, CELLS + KIND + SOURCE + MODEL_NAMES)
    snapshot = output_snapshot(spark, output_dir, snapshot_id)
    documents.write_comparison_index(serving, snapshot, labelled=True)
    return serving.labelled_comparison_entries


def model_peer_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write the inverted index mapping each model to its score and rank on every leaderboard."""
    serving = Serving.open(spark, data_dir, CELLS + KIND)
    snapshot = output_snapshot(spark, output_dir, snapshot_id)
    return indexes.build_peer_index(documents.write_peer_index(serving, snapshot))


def benchmark_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write an index of the composites reporting each benchmark, with its primary metric in each."""
    serving = Serving.open(spark, data_dir, CELLS)
    snapshot = output_snapshot(spark, output_dir, snapshot_id)
    return select_columns(
        documents.write_benchmark_index(serving, snapshot, labelled=False),
        """benchmark_key composite_slug family_id parent_id primary_metric metric_name
        lower_is_better models_count avg_score top_score appearance_count appearance_order""",
    )


def load_index_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write both indexes, read them back, and return per-entry totals with the header fields."""
    snapshot = output_snapshot(spark, output_dir, snapshot_id)
    serving = Serving.open(spark, data_dir, CELLS + KIND + SOURCE + MODEL_NAMES)
    documents.write_indexes(serving, snapshot)

    def summarise_index(name: str) -> DataFrame:
        header, sections = index_documents.load_index(spark, snapshot.folder, name)
        return with_scalar_columns(
            union_by_name(*starmap(entry_totals, sections.items())), header
        )

    return select_columns(
        union_by_name(*map(summarise_index, index_documents.SCHEMAS)),
        """section entry_key generated_at config_version metric_group_order benchmark_count
        item_count control_total score_min score_max metrics""",
    )


def corpus_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write the manifest: exact counts of facts, models, evals, slices, composites and families."""
    serving = Serving.open(spark, data_dir, PARTY_FLAG + SLICES)
    snapshot = output_snapshot(spark, output_dir, snapshot_id)
    return documents.write_manifest(
        serving, snapshot, IngestBatch(spark, data_dir).ignored_sources
    )


def headline_reproducibility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write counts of reproducibility gaps and missing setup fields, overall and by category."""
    serving = Serving.open(spark, data_dir, DOCUMENTATION)
    snapshot = output_snapshot(spark, output_dir, snapshot_id)
    return select_columns(
        documents.write_reproducibility_headline(serving, snapshot),
        "scope field total_triples gap_triples agentic_triples gap_rate missing_count missing_rate",
    )


def headline_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write completeness, provenance and comparability statistics, overall and by category."""
    serving = Serving.open(spark, data_dir, SIGNALS)
    snapshot = output_snapshot(spark, output_dir, snapshot_id)
    return documents.write_signal_headlines(serving, snapshot).drop("gap_count")


def headline_rollups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write rollups by developer, model family, composite and category, most evaluated first."""
    serving = Serving.open(spark, data_dir, CELLS + MODEL_NAMES)
    snapshot = output_snapshot(spark, output_dir, snapshot_id)
    return select_columns(
        documents.write_rollups(serving, snapshot, labelled=False),
        "dimension name model_count benchmark_count evaluation_count position",
    )


def headline_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write the headline rollups with developer routes and display names, as the build jobs do."""
    serving = Serving.open(spark, data_dir, CELLS + MODEL_NAMES + SOURCE)
    snapshot = output_snapshot(spark, output_dir, snapshot_id)
    return select_columns(
        documents.write_rollups(serving, snapshot, labelled=True).where(
            "dimension <> 'category'"
        ),
        "dimension name position route family_name composite_name",
    )
