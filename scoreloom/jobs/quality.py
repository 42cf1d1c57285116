"""Data quality reports on dropped, inferred, unresolved and conflicting data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs.common import select_columns
from scoreloom.operators import (
    cards,
    metric_metadata,
    registry_checks,
    reports,
    resolution,
)
from scoreloom.operators.resolution import ENTITY_TYPES
from scoreloom.plans.corpus import Corpus
from scoreloom.plans.curation import Curation
from scoreloom.plans.details import IDS, KEYS, KIND, PARTY_FLAG, SIGNALS, VARIANTS
from scoreloom.runtime.scratch import store
from scoreloom.runtime.threads import run_concurrently


def drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the results dropped during cleaning, per source."""
    return Corpus.open(spark, data_dir, KEYS).drop_report


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a run's data quality: unresolved names, anomalies, divergence and completeness."""
    corpus = Corpus.open(spark, data_dir, [*SIGNALS, *IDS, "scale_anomaly"])
    return select_columns(
        reports.build_run_summary(*corpus.fetch("documented_facts", "divergences")),
        """fact_count unresolved_model unresolved_benchmark unresolved_metric unresolved_org
        unresolved_harness resolved_triples scale_anomalies variant_checked variant_divergent
        cross_party_checked cross_party_divergent completeness_avg completeness_min completeness_max
        no_partial_rate""",
    )


def unresolved_names(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List the most frequent names that match no alias, for curators to review."""
    corpus = Corpus.open(spark, data_dir)
    unresolved = resolution.count_unresolved_names(
        corpus.records, corpus.curation.entity_aliases, ENTITY_TYPES
    )
    return reports.top_unresolved_names(store(unresolved, "missed_names"), top)


def alias_collapse(
    spark: SparkSession, data_dir: str, more_than: int = 5, top: int = 20
) -> DataFrame:
    """Find canonical IDs with unusually many raw names, which may indicate over-merging."""
    facts = Corpus.open(spark, data_dir, IDS).cleaned_results
    return reports.top_aliased_ids(facts, more_than, top)


def scale_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise scores that are inconsistent with their metric's scale, by unit and kind."""
    return reports.scale_anomalies(Corpus.open(spark, data_dir, KIND).cleaned_results)


def unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comparability groups with mixed units, and facts checked against the wrong threshold."""
    corpus = Corpus.open(spark, data_dir, VARIANTS)
    return reports.unit_conflicts(corpus.facts, corpus.variant_divergence)


def verified_flag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fill rate of the verified flag, which sets the party, in and outside the aggregator."""
    return reports.compute_verified_flag_coverage(
        Corpus.open(spark, data_dir, PARTY_FLAG).cleaned_results
    )


def declared_party_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the relationship declared in the records with their assigned reporting party."""
    facts = Corpus.open(spark, data_dir, ["declared_relationship"]).cleaned_results
    return reports.with_party_shares(
        store(reports.count_declared_parties(facts), "declared_parties")
    )


def inference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the metric metadata and categorisation is curated versus inferred."""
    corpus = Corpus.open(spark, data_dir)
    input_columns = [*metric_metadata.SCALE_INPUTS, *metric_metadata.KIND_INPUTS]
    results, metrics, categories = run_concurrently(
        spark,
        lambda: corpus.resolved_results(["metric"], input_columns),
        lambda: corpus.curation.canonical_metrics,
        lambda: corpus.curation.categories,
    )
    with_metadata = metric_metadata.with_kinds(
        metric_metadata.with_scales(results, metrics), metrics
    )
    return reports.summarise_metadata_origins(with_metadata, categories)


def card_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid card files, orphans, collisions, malformed sections and missing cards."""
    corpus = Corpus.open(spark, data_dir, KEYS)
    table_names = (
        "curation.card_files",
        "curation.cards",
        "curation.matched_cards",
        "appearances",
    )
    return cards.build_quality_report(*corpus.fetch(*table_names))


def dangling_registry_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dangling foreign keys in the registry, with their reference counts."""
    return registry_checks.find_dangling_references(
        partial(getattr, Curation(spark, data_dir))
    )


def ambiguous_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List aliases that map to multiple canonical IDs and are resolved only by a tie-break."""
    return registry_checks.find_ambiguous_aliases(
        Curation(spark, data_dir).entity_aliases
    )
