"""Build the canonical tables from records: staged results, facts, signals and dimensions."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions import ids
from scoreloom.operators import (
    cleaning,
    comparability,
    composites,
    dimensions,
    documentation,
    metric_metadata,
    provenance,
    resolution,
    staging,
)
from scoreloom.operators.relational import extend
from scoreloom.operators.results import ALL_COLUMNS, RESULT_KEY, result_rows
from scoreloom.operators.sieve import Sieve
from scoreloom.operators.skew import HotKeys
from scoreloom.plans.curation import Curation
from scoreloom.plans.delivery import IngestBatch
from scoreloom.plans.details import ALL_FACT_COLUMNS, KEYS, PAYLOAD
from scoreloom.plans.tables import TableDefinition, Tables, reused_table, table
from scoreloom.runtime.scratch import store
from scoreloom.runtime.session import hot_group_rows
from scoreloom.runtime.sizing import row_count_upper_bound, repartition_small_scan
from scoreloom.runtime.threads import run_concurrently, shared_property
from scoreloom.sources.records import read_records, upsert_records

# Result columns required to build any fact.
_REQUIRED_COLUMNS = (
    *cleaning.CLEANING_INPUTS,
    *staging.STAGING_INPUTS,
    *metric_metadata.SCALE_INPUTS,
)

# Fact columns that require a join, mapped to the result columns they are derived from.
_JOINED_COLUMN_INPUTS = {
    "org_id": ("org_raw",),
    "harness_id": ("harness_raw",),
    "metric_kind": metric_metadata.KIND_INPUTS,
}

_STAGING_LOOKUPS = (
    "model_keys",
    "subject_keys",
    "reporter_spellings",
    "curation.canonical_metrics",
)


class Corpus(Tables):
    """Tables derived from a set of records and the curated reference data.

    ``details`` lists the columns to include in the facts; see ``scoreloom.plans.details``. Other
    columns are pruned, so they are neither read nor shuffled. If ``details`` includes all payload
    columns, these appear only in ``detailed_facts`` and the fact table. ``records`` may be a
    callable, which is only invoked if a table needs the records.
    """

    def __init__(
        self,
        records: DataFrame | TableDefinition | None,
        curation: Curation,
        details: Iterable[str] = ALL_FACT_COLUMNS,
        aggregator: str = staging.AGGREGATOR_SOURCE,
    ):
        super().__init__(curation.spark, curation.shelf)
        self._records = records
        self.curation = curation
        self.details = tuple(dict.fromkeys([*KEYS, *details]))
        self.payload = PAYLOAD if set(PAYLOAD) <= set(self.details) else ()
        self.reporters = [
            entity_type
            for entity_type in ("org", "harness")
            if f"{entity_type}_id" in self.details
        ]
        self.aggregator = aggregator

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        details: Iterable[str] = ALL_FACT_COLUMNS,
    ) -> "Corpus":
        """Load a corpus from a directory containing the record table, registry and cards."""
        return cls(read_records(spark, data_dir), Curation(spark, data_dir), details)

    def after(self, batch: IngestBatch) -> "Corpus":
        """Return a new corpus with the batch's records upserted."""

        def merge_records() -> DataFrame:
            return upsert_records(self.records, batch.records)

        return Corpus(merge_records, self.curation, self.details, self.aggregator)

    @shared_property
    def records(self) -> DataFrame:
        return (
            self._records if isinstance(self._records, DataFrame) else self._records()
        )

    def resolved_results(
        self, entity_types: Sequence[str], columns: Iterable[str] = ()
    ) -> DataFrame:
        """Return results with the given columns, resolving ids only for the given entity types."""
        results = result_rows(
            self.records,
            [*RESULT_KEY, *resolution.raw_name_key(entity_types), *columns],
        )
        groups = resolution.group_entity_types(entity_types)
        lookups = run_concurrently(
            self.spark, *(partial(self._spellings, group) for group in groups)
        )
        for group, name_lookup in zip(groups, lookups):
            results = resolution.join_lookup(results, name_lookup, group)
        return results

    def _spellings(self, entity_types: Sequence[str]) -> DataFrame:
        raw_names = self._result_columns(resolution.raw_name_key(entity_types))
        resolved = resolution.resolve_raw_names(
            raw_names, self.curation.entity_aliases, entity_types
        )
        return store(resolved, "spellings")

    def _result_columns(self, columns: Sequence[str]) -> DataFrame:
        """Select columns from the results if materialised, else from the records' nested fields."""
        if "results" in self.shelf.also_reused:
            return self.results.select(*columns)
        return result_rows(self.records, columns)

    def _with_payload(self, facts: DataFrame) -> DataFrame:
        if not self.payload:
            return facts
        return facts.join(
            self._result_columns([*RESULT_KEY, *self.payload]), list(RESULT_KEY)
        )

    @table
    def sources(self) -> DataFrame:
        return composites.count_records_by_source(self.records)

    @table
    def source_composites(self) -> DataFrame:
        return composites.map_sources_to_composites(
            self.sources, self.curation.source_claims
        )

    @reused_table
    def model_spellings(self) -> DataFrame:
        aliases, source_assignments = self.curation.fetch(
            "entity_aliases", "source_claims"
        )
        return staging.resolve_models(
            self._result_columns(staging.MODEL_INPUTS), aliases, source_assignments
        )

    @reused_table
    def model_keys(self) -> DataFrame:
        return staging.with_model_keys(
            *self.fetch("model_spellings", "curation.model_roots")
        )

    @reused_table
    def subject_spellings(self) -> DataFrame:
        raw_names = self._result_columns(staging.SUBJECT_INPUTS)
        return staging.resolve_subjects(raw_names, self.curation.entity_aliases)

    @reused_table
    def subject_keys(self) -> DataFrame:
        return staging.with_subject_context(self.subject_spellings)

    @shared_property
    def reporter_spellings(self) -> DataFrame | None:
        return self._spellings(self.reporters) if self.reporters else None

    @table
    def results(self) -> DataFrame:
        return self._results_of(self.records)

    def _results_of(self, records: DataFrame) -> DataFrame:
        input_columns = (
            name
            for column in self.details
            for name in _JOINED_COLUMN_INPUTS.get(column, [column])
        )
        optional_columns = [name for name in input_columns if name in ALL_COLUMNS]
        if self._stores_stages:
            optional_columns.append("run_hash")
        return result_rows(
            repartition_small_scan(records), [*_REQUIRED_COLUMNS, *optional_columns]
        )

    @table
    def staged_results(self) -> DataFrame:
        results, *lookups = self.fetch("results", *_STAGING_LOOKUPS)
        return self._staged(results, lookups)

    def _staged(
        self, results: DataFrame, lookups: Sequence[DataFrame | None]
    ) -> DataFrame:
        models, subjects, reporters, metrics = lookups
        extra_lookups = {} if reporters is None else {tuple(self.reporters): reporters}
        results = results.drop(*self.payload)
        staged = staging.with_keys(
            results, models, subjects, self.aggregator, extra_lookups
        )
        staged = metric_metadata.with_scales(staged, metrics)
        if "metric_kind" in self.details:
            staged = metric_metadata.with_kinds(staged, metrics)
        return staged

    @property
    def _stores_stages(self) -> bool:
        return "staged_results" in self.shelf.also_reused

    def _by_repetition(self) -> tuple[DataFrame, DataFrame | None]:
        """Split rows into potentially duplicated runs and the rest (``None`` if not worthwhile).

        The rows are staged results if those are materialised, and records otherwise.
        """
        if self._stores_stages:
            rows = self.staged_results
            records = rows.where("result_idx = 0")
        else:
            run_hash = ids.run_hash("evaluation_id", "record_path")
            rows = records = extend(self.records, run_hash=run_hash)
        # Stages saved by an earlier version have no run_hash column.
        if "run_hash" not in rows.columns or row_count_upper_bound(
            rows
        ) <= hot_group_rows(self.spark):
            return rows, None
        return Sieve.of(records, "run_hash", having="count(*) > 1").split(rows)

    @table
    def cleaned_results(self) -> DataFrame:
        """Return the facts without materialising them, for jobs that read them only once."""
        if self._stores_stages:
            return cleaning.clean_results(*self._by_repetition()).drop("run_hash")
        splits, lookups = run_concurrently(
            self.spark, self._by_repetition, partial(self.fetch, *_STAGING_LOOKUPS)
        )
        if splits[1] is None:
            return cleaning.clean_results(self.staged_results)
        return cleaning.clean_results(
            *(self._staged(self._results_of(split), lookups) for split in splits)
        )

    @reused_table
    def facts(self) -> DataFrame:
        non_payload_columns = (
            name for name in self.details if name not in self.payload
        )
        return self.cleaned_results.selectExpr(*non_payload_columns)

    @table
    def detailed_facts(self) -> DataFrame:
        return self._with_payload(self.facts)

    @table
    def drop_report(self) -> DataFrame:
        return cleaning.drop_report(
            self.sources, self.staged_results, self.cleaned_results
        )

    @table
    def documented_facts(self) -> DataFrame:
        facts_with_cards = documentation.with_card_summary(
            *self.fetch("facts", "curation.card_profiles")
        )
        return documentation.with_completeness(
            documentation.with_reproducibility(facts_with_cards)
        )

    @table
    def variant_divergence(self) -> DataFrame:
        return comparability.variant_divergence(self.facts)

    @table
    def organisation_scores(self) -> DataFrame:
        return comparability.organisation_scores(self.facts)

    @table
    def divergences(self) -> DataFrame:
        variants = self.variant_divergence
        org_scores = comparability.organisation_scores(
            comparability.prefilter_multi_org_facts(self.facts)
        )
        return comparability.divergences(
            variants, comparability.compute_organisation_spread(org_scores)
        )

    @shared_property
    def hot_pairs(self) -> HotKeys:
        return provenance.hot_pairs(self.facts)

    @table
    def group_signals(self) -> DataFrame:
        groups, hot_keys = self.fetch("divergences", "hot_pairs")
        return provenance.with_reporting_orgs(
            groups, ["group_id"], self.facts, hot_keys
        )

    @shared_property
    def hot_groups(self) -> HotKeys:
        return HotKeys.find(self.facts, ["group_id"])

    @table
    def fact_table(self) -> DataFrame:
        inputs = self.fetch(
            "facts", "curation.card_profiles", "group_signals", "hot_groups"
        )
        return self._with_payload(
            dimensions.fact_table(*inputs, keys_only=bool(self.payload))
        )

    @table
    def reported_benchmarks(self) -> DataFrame:
        return dimensions.reported_benchmarks(self.facts)

    @reused_table
    def appearances(self) -> DataFrame:
        return dimensions.appearances(
            *self.fetch("reported_benchmarks", "curation.benchmarks_with_families")
        )

    @table
    def described_appearances(self) -> DataFrame:
        return dimensions.with_card_and_category(
            *self.fetch("appearances", "curation.categories", "curation.card_profiles")
        )

    @table
    def benchmarks_dim(self) -> DataFrame:
        return dimensions.benchmarks_dim(
            *self.fetch("described_appearances", "documented_facts")
        )

    @table
    def composites_dim(self) -> DataFrame:
        return dimensions.composites_dim(self.facts, self.source_composites)

    @table
    def families_dim(self) -> DataFrame:
        return dimensions.families_dim(
            *self.fetch(
                "facts", "curation.parented_benchmarks", "curation.canonical_families"
            )
        )

    @table
    def models_dim(self) -> DataFrame:
        return dimensions.models_dim(
            *self.fetch("facts", "curation.canonical_models", "curation.canonical_orgs")
        )

    @table
    def metrics_dim(self) -> DataFrame:
        return self.curation.canonical_metrics
