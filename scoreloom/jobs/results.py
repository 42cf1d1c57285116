"""Jobs that return one row per reported result, before any filtering."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs.common import select_columns
from scoreloom.operators import documentation, metric_metadata, results
from scoreloom.operators.resolution import ENTITY_TYPES
from scoreloom.operators.results import RESULT_KEY, result_rows
from scoreloom.plans.corpus import Corpus
from scoreloom.plans.details import FLATTENED, IDS, KEYS, RAW_NAMES, STRATEGIES, TIMES
from scoreloom.runtime.sizing import repartition_small_scan
from scoreloom.runtime.threads import run_concurrently
from scoreloom.sources.records import read_records


def _results_with_cards(corpus: Corpus, columns: Iterable[str]) -> DataFrame:
    input_dfs = run_concurrently(
        corpus.spark,
        lambda: corpus.resolved_results(["benchmark"], columns),
        lambda: corpus.curation.card_profiles,
    )
    return documentation.with_card_summary(*input_dfs)


def explode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode records into one row per score with stable IDs, flagging generated IDs that collide."""
    records = read_records(spark, data_dir)
    columns = [
        "source_config",
        "evaluation_id",
        "fact_id",
        "result_id",
        "given_result_id",
        "score",
    ]
    flagged = results.flag_id_collisions(
        result_rows(records, [*RESULT_KEY, *columns]),
        result_rows(records, ["given_result_id"]),
    )
    return select_columns(
        flagged,
        "record_path result_idx source_config evaluation_id fact_id result_id id_collision score",
    )


def raw_entity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw model, benchmark, metric, organisation and harness name of every result."""
    return result_rows(read_records(spark, data_dir), [*RESULT_KEY, *RAW_NAMES])


def resolve_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all five raw names to canonical IDs with their match strategy; keep unresolved rows."""
    resolved = Corpus.open(spark, data_dir).resolved_results(ENTITY_TYPES)
    return resolved.selectExpr(*RESULT_KEY, *IDS, *STRATEGIES)


def metric_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each result's bounds, direction and unit from the registry, then record, then inference."""
    corpus = Corpus.open(spark, data_dir)
    resolved = corpus.resolved_results(["metric"], metric_metadata.SCALE_INPUTS)
    return select_columns(
        metric_metadata.with_scales(resolved, corpus.curation.canonical_metrics),
        """record_path result_idx min_score max_score lower_is_better direction_source metric_unit
        unit_source""",
    )


def metric_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each result a metric kind, inferring it from the metric name if none is declared."""
    corpus = Corpus.open(spark, data_dir)
    resolved = corpus.resolved_results(["metric"], metric_metadata.KIND_INPUTS)
    kinds = metric_metadata.with_kinds(resolved, corpus.curation.canonical_metrics)
    return select_columns(kinds, "record_path result_idx metric_kind kind_source")


def flatten_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten uncertainty, setup and sample-file fields, serialising semi-structured ones as JSON."""
    return result_rows(read_records(spark, data_dir), [*RESULT_KEY, *FLATTENED])


def result_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each result's run, retrieval and benchmark update timestamps."""
    return result_rows(read_records(spark, data_dir), [*RESULT_KEY, *TIMES])


def setup_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and fingerprint each result's generation setup, and count its occurrences."""
    setups = results.extract_normalised_setups(
        repartition_small_scan(read_records(spark, data_dir))
    )
    return results.with_setup_counts(setups)


def stage_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each result its keys, reporting party and comparability group."""
    return select_columns(
        Corpus.open(spark, data_dir, KEYS).staged_results,
        """record_path result_idx composite_slug model_key benchmark_key slice_key metric_key party
        group_id""",
    )


def reproducibility_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag results missing setup fields needed to reproduce them; agentic results require more."""
    results_df = _results_with_cards(
        Corpus.open(spark, data_dir), documentation.REPRODUCIBILITY_INPUTS
    )
    gaps = documentation.with_reproducibility(results_df)
    return select_columns(
        gaps.withColumnRenamed("missing_setup_fields", "missing_fields"),
        "record_path result_idx is_agentic required_count populated_count missing_fields has_gap",
    )


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each result's documentation completeness from its benchmark card and source."""
    results_df = _results_with_cards(
        Corpus.open(spark, data_dir), documentation.COMPLETENESS_INPUTS
    )
    scored = documentation.with_completeness(results_df)
    return select_columns(
        scored.withColumnRenamed("missing_documentation", "missing_fields"),
        """record_path result_idx completeness_score data_share missing_fields card_missing_count
        has_partial""",
    )
