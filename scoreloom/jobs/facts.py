"""Jobs that build facts and their provenance and comparability signals."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs.common import DEFAULT_SNAPSHOT_ID, output_snapshot, select_columns
from scoreloom.operators import comparability, provenance
from scoreloom.operators.results import RESULT_KEY
from scoreloom.plans.corpus import Corpus
from scoreloom.plans.details import DIVERGENCE, KEYS, PROVENANCE, VARIANTS
from scoreloom.runtime.scratch import store


def clean_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop missing scores, sentinel scores and superseded reports, and flag scale anomalies."""
    return select_columns(
        Corpus.open(spark, data_dir, KEYS).cleaned_results,
        """record_path result_idx fact_id composite_slug model_key benchmark_key slice_key
        metric_key party group_id score metric_unit min_score max_score lower_is_better
        scale_anomaly""",
    )


def provenance_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the organisations that report each fact's model and benchmark pair."""
    corpus = Corpus.open(spark, data_dir, RESULT_KEY + PROVENANCE)
    facts = corpus.facts
    with_org_counts = provenance.with_reporting_orgs(
        facts, RESULT_KEY, facts, corpus.hot_pairs
    )
    return select_columns(
        provenance.with_provenance(with_org_counts),
        "record_path result_idx org_key reporting_orgs is_multi_source first_party_only",
    )


def variant_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag comparability groups whose scores differ across setups beyond their scale's threshold."""
    corpus = Corpus.open(spark, data_dir, VARIANTS)
    return select_columns(
        comparability.variant_divergence(corpus.cleaned_results),
        "group_id fact_count threshold basis differing_fields magnitude has_variant_divergence",
    )


def differing_setup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of each setup field that varies within a group, to explain divergence."""
    corpus = Corpus.open(spark, data_dir, [*RESULT_KEY, *VARIANTS, "reported_setup"])
    setup_values = comparability.get_varying_setup_values(
        corpus.facts, corpus.variant_divergence
    )
    return select_columns(
        comparability.with_value_order(store(setup_values, "setup_values")),
        "group_id field value_order record_path result_idx original_value fact_count",
    )


def organisation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's median score and representative run in multi-organisation groups."""
    org_scores = Corpus.open(spark, data_dir, DIVERGENCE).organisation_scores
    return select_columns(
        comparability.filter_multi_org_groups(org_scores),
        "group_id org_key org_name fact_count median_score record_path result_idx",
    )


def cross_party_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag comparability groups where organisations' scores differ beyond their scale's threshold."""
    divergences = Corpus.open(spark, data_dir, DIVERGENCE).divergences.where(
        "org_count IS NOT NULL"
    )
    column_renames = {
        "cross_party_magnitude": "magnitude",
        "cross_party_differing_fields": "differing_fields",
    }
    return select_columns(
        divergences.withColumnsRenamed(column_renames),
        """group_id org_count scores_by_organization magnitude threshold basis
        has_cross_party_divergence differing_fields""",
    )


def fact_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write the full fact table and return each fact's keys and four quality signals."""
    corpus = Corpus.open(spark, data_dir)
    snapshot = output_snapshot(spark, output_dir, snapshot_id)
    return select_columns(
        snapshot.write("fact_table", corpus.fact_table, keys_from=corpus.facts),
        """snapshot_id record_path result_idx fact_id composite_slug model_key benchmark_key
        metric_key group_id score is_agentic has_gap completeness_score is_multi_source
        first_party_only has_variant_divergence variant_magnitude has_cross_party_divergence
        cross_party_magnitude org_count""",
    )
