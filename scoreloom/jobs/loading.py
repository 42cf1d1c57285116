"""Jobs that load record files, cards and the registry into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs.common import resolve_output_dir
from scoreloom.operators import audit
from scoreloom.operators.relational import aggregate, project, union_by_name
from scoreloom.plans.curation import Curation
from scoreloom.plans.delivery import IngestBatch
from scoreloom.runtime.scratch import store
from scoreloom.runtime.threads import run_concurrently
from scoreloom.sinks.tables import write_document, write_table, write_tables
from scoreloom.sources import cards, records, registry


def ingest_record_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw record files, load the valid ones and quarantine the rest.

    Writes the ``eval_records``, ``rejected_files`` and ``reject_counts`` tables, and returns the
    status of every file.
    """
    batch = IngestBatch(spark, data_dir)
    outputs = {
        records.RECORD_TABLE: batch.records,
        "rejected_files": batch.rejected_files,
        "reject_counts": batch.reject_counts,
    }
    written = write_tables(outputs, resolve_output_dir(spark, output_dir))
    records.require_sources(written[records.RECORD_TABLE])
    accepted = project(
        written[records.RECORD_TABLE],
        file_path="record_path",
        source_config="source_config",
        status="'accepted'",
        evaluation_id="evaluation_id",
        model_raw="model_info.id",
        result_count="size(evaluation_results.evaluation_name)",
    )
    return union_by_name(accepted, written["rejected_files"].drop("reason"))


def audit_record_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count invalid files, schema versions and populated optional fields per source.

    Writes the counts and a sample of failures per source as JSON, and returns the counts.
    """
    output_path = resolve_output_dir(spark, output_dir)
    validated = records.validate_files(records.read_record_files(spark, data_dir))
    file_profiles = store(audit.profile_files(validated), "audited_files")
    counts, _ = run_concurrently(
        spark,
        lambda: write_document(audit.count_files(file_profiles), output_path, "audit"),
        lambda: write_document(
            audit.sample_failures(file_profiles), output_path, "example_failures"
        ),
    )
    return counts


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected files by source and rejection reason, to show each source what to fix."""
    rejected = records.rejected_files(
        records.validate_files(IngestBatch(spark, data_dir).files)
    )
    return aggregate(
        rejected,
        ["source_config", "status", "reason"],
        file_count="count(*)",
        first_path="min(file_path)",
    )


def load_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``cards`` table, with one benchmark card per normalised name."""
    cards_df = cards.load_cards(cards.read_card_files(spark, data_dir))
    return write_table(cards_df, resolve_output_dir(spark, output_dir), "cards")


def load_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the registry with its declared schemas, and profile missing values and invalid JSON."""
    curation = Curation(spark, data_dir)
    tables = dict(zip(registry.SCHEMAS, curation.fetch(*registry.SCHEMAS)))
    registry.require_aliases(curation.entity_aliases)
    written = write_tables(tables, resolve_output_dir(spark, output_dir))
    return registry.profile_columns(
        {name: written[name] for name in registry.ENTITY_TABLES}
    )
