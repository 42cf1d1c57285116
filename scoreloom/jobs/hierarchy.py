"""Jobs that build each level of the navigation hierarchy and the full hierarchy document."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs.common import DEFAULT_SNAPSHOT_ID, output_snapshot, select_columns
from scoreloom.plans import documents
from scoreloom.plans.details import CELLS, KEYS, SIGNALS, SLICES, SOURCE
from scoreloom.plans.serving import Serving


def hierarchy_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each composite's top-level benchmarks with their metrics and primary metric."""
    return Serving.open(spark, data_dir, CELLS).hierarchy_benchmarks


def hierarchy_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the slices under each top-level benchmark: sibling benchmarks and per-subject subsets."""
    return select_columns(
        Serving.open(spark, data_dir, CELLS + SLICES).hierarchy_slices,
        "composite_slug benchmark_key slice_id origin display_name is_bare_stem metrics sources",
    )


def hierarchy_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up top-level benchmarks by composite: dominant category, tags and signal totals."""
    return select_columns(
        Serving.open(spark, data_dir, SIGNALS + SOURCE).hierarchy_composites,
        """composite_slug benchmark_count category domains languages tasks results_total gap_count
        multi_source_count first_party_only_count variant_divergent cross_party_divergent
        completeness_avg""",
    )


def hierarchy_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group composites into families, each with a layout, a primary benchmark and signals."""
    return select_columns(
        Serving.open(spark, data_dir, SIGNALS + SOURCE).hierarchy_families,
        """family_key layout category composite_count benchmark_count evals_count results_total
        gap_count completeness_avg primary_composite primary_benchmark domains""",
    )


def cross_suite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmarks that appear in two or more families, and flag each one's primary family."""
    return Serving.open(spark, data_dir, KEYS).cross_suite_index


def hierarchy_document(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write the full hierarchy as JSON, including its statistics and the cross-suite index.

    Returns one summary row per family, since a family's full entry may be too large for one row.
    """
    serving = Serving.open(spark, data_dir, CELLS + SIGNALS + SLICES + SOURCE)
    return select_columns(
        documents.write_hierarchy(
            serving, output_snapshot(spark, output_dir, snapshot_id)
        ),
        "family_key layout category composite_count benchmark_count evals_count primary_benchmark",
    )
