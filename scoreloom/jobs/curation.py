"""Registry and benchmark card jobs: lineage, taxonomy, categories and labels."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions import ids, labels
from scoreloom.jobs.common import select_columns
from scoreloom.operators import lineage, overrides
from scoreloom.operators.relational import aggregate, extend, project
from scoreloom.operators.results import result_rows
from scoreloom.plans.corpus import Corpus
from scoreloom.plans.curation import Curation
from scoreloom.sources.records import read_records


def model_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve model roots via quantisation and variant links, handling cycles and dangling links."""
    curation = Curation(spark, data_dir)
    models = lineage.with_variant_parent(curation.canonical_models)
    with_roots = lineage.with_root(
        models.withColumnRenamed("id", "model_id"), curation.model_roots
    )
    return select_columns(with_roots, "model_id variant_parent root_id hops")


def source_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source to its composite leaderboard. Multiple matches indicate a curation conflict."""
    return Corpus.open(spark, data_dir).source_composites


def benchmark_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each benchmark ID to the stem shared by its level, version and prompt variants."""
    return select_columns(
        Curation(spark, data_dir).stemmed_benchmarks, "benchmark_id stem overridden"
    )


def benchmark_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sibling benchmarks under their stem, respecting curated parents and promotions."""
    benchmarks = Curation(spark, data_dir).parented_benchmarks
    return select_columns(benchmarks, "benchmark_id parent_id is_slice changed")


def phantom_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create placeholders for missing slice parents, deriving names and tags from their members."""
    placeholders = Curation(spark, data_dir).phantom_benchmarks
    return select_columns(placeholders, "benchmark_id display_name tags member_count")


def family_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each benchmark to a curated or singleton family; slices inherit their parent's."""
    benchmarks = Curation(spark, data_dir).benchmarks_with_families
    return select_columns(
        benchmarks, "benchmark_id anchor_id family_id family_name claims"
    )


def match_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cards to benchmarks, select one per benchmark, and list orphans and collisions."""
    return Curation(spark, data_dir).matched_cards


def card_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed text, list and risk fields from each benchmark's semi-structured card."""
    return select_columns(
        Curation(spark, data_dir).card_profiles,
        """benchmark_id card_name overview goal data_size data_licensing generated_by domains
        languages tasks methods risks flagged_count""",
    )


def benchmark_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each benchmark as Safety, Agentic, Reasoning, Knowledge or General."""
    return Curation(spark, data_dir).categories


def _count_results_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    names_df = result_rows(read_records(spark, data_dir), ["evaluation_name"])
    labels_df = project(names_df, label="evaluation_name").where("label IS NOT NULL")
    return aggregate(labels_df, ["label"], result_count="count(*)")


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a display name and a URL-safe route for each evaluation name."""
    name_overrides = Curation(spark, data_dir).registry_overrides
    labels_df = overrides.with_pretty_name(
        _count_results_by_label(spark, data_dir), "label", name_overrides
    )
    return select_columns(
        extend(labels_df, route=ids.url_encode("label")),
        "label pretty_name route result_count",
    )


def split_metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split evaluation names such as 'X Mean Score' into a base label and a metric suffix."""
    suffixes = project(
        _count_results_by_label(spark, data_dir),
        "label",
        metric_tail=labels.extract_metric_suffix("label"),
    )
    base_expr = f"coalesce({labels.strip_suffix('label', 'metric_tail')}, label)"
    return select_columns(
        extend(suffixes, base_label=base_expr), "label base_label metric_tail"
    )
