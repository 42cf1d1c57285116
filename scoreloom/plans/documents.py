"""Write the five JSON documents of a snapshot.

Each function writes one document, or one part of it, and returns the flat rows it was built from,
or the document's entries if there is no flat representation.
"""

from functools import partial

from pyspark.sql import DataFrame

from scoreloom.functions.metrics import GROUP_ORDER
from scoreloom.functions.sql import collect_ordered_map, quote, struct, string_array
from scoreloom.operators import documents, headlines, reports
from scoreloom.operators.relational import aggregate, project, cross_join_single_rows
from scoreloom.plans.index_documents import HEADER
from scoreloom.plans.serving import Serving
from scoreloom.plans.snapshots import CONFIG_VERSION, Snapshot
from scoreloom.runtime.scratch import store
from scoreloom.runtime.threads import run_concurrently
from scoreloom.sinks.fragments import write_fragments
from scoreloom.sinks.tables import write_document

# Path of each document, relative to the snapshot directory.
LOCATIONS = {
    "manifest": "manifest.json",
    "headline": "headline",
    "hierarchy": "hierarchy",
    "comparison_index": "comparison_index",
    "benchmark_index": "benchmark_index",
}


def write_manifest(serving: Serving, snapshot: Snapshot, about: DataFrame) -> DataFrame:
    """Write the corpus counts, verified flag coverage and the single metadata row in ``about``."""
    counts = serving.manifest
    coverage = reports.compute_verified_flag_coverage(
        serving.corpus.facts, serving.corpus.aggregator
    )
    coverage_by_group = collect_ordered_map(
        "source_group", struct(*coverage.drop("source_group").columns)
    )
    manifest = cross_join_single_rows(
        counts, aggregate(coverage, [], verified_flag_coverage=coverage_by_group), about
    )
    return snapshot.write_document("manifest", manifest).select(*counts.columns)


def write_reproducibility_headline(serving: Serving, snapshot: Snapshot) -> DataFrame:
    rows = store(serving.headline_reproducibility, "headline_reproducibility")
    snapshot.write_document(
        "headline/reproducibility", documents.build_reproducibility_block(rows)
    )
    return rows


def write_signal_headlines(serving: Serving, snapshot: Snapshot) -> DataFrame:
    rows = store(serving.headline_signals, "headline_signals")
    snapshot.write_document("headline/signals", documents.build_signal_blocks(rows))
    return rows


def write_rollups(serving: Serving, snapshot: Snapshot, labelled: bool) -> DataFrame:
    """Write the ranked rollups, adding routes and dimension display names if ``labelled``."""
    rows = serving.headline_rollups
    if labelled:
        dimension_tables = serving.fetch("corpus.models_dim", "corpus.composites_dim")
        rows = headlines.with_rollup_labels(rows, *dimension_tables)
    written = snapshot.write_document("headline/rollups", rows, "dimension", "position")
    return written.drop("snapshot_id")


def write_comparison_index(
    serving: Serving, snapshot: Snapshot, labelled: bool
) -> DataFrame:
    """Write the leaderboards per eval, adding dimension display names if ``labelled``."""
    if labelled:
        entries, models = serving.fetch(
            "labelled_comparison_entries", "corpus.models_dim"
        )
        models = project(
            models,
            "model_key",
            "developer",
            model_name="display_name",
            model_family="family",
        )
    else:
        entries = serving.comparison_entries.drop("primary_metric")
        models = None
    comparison = serving.comparison_index
    fragments = documents.build_comparison_fragments(
        snapshot.stamp(entries), comparison, models
    )
    group_order = project(
        serving.spark.range(1), metric_group_order=string_array(GROUP_ORDER)
    )
    _write_index(snapshot, "comparison_index", group_order, "evals", fragments)
    return comparison


def write_peer_index(serving: Serving, snapshot: Snapshot) -> DataFrame:
    fragments = documents.build_peer_fragments(snapshot.stamp(serving.comparison_index))
    write_fragments(fragments, snapshot.folder, "comparison_index/by_model")
    return serving.comparison_index


def write_benchmark_index(
    serving: Serving, snapshot: Snapshot, labelled: bool
) -> DataFrame:
    """Write the appearances per benchmark, adding composite names if ``labelled``."""
    rows = serving.benchmark_index
    composites = serving.corpus.composites_dim if labelled else None
    fragments = documents.build_benchmark_fragments(snapshot.stamp(rows), composites)
    appearances = serving.benchmark_appearances
    count = aggregate(appearances, [], benchmark_count="count(DISTINCT benchmark_key)")
    _write_index(snapshot, "benchmark_index", count, "benchmarks", fragments)
    return rows


def write_indexes(serving: Serving, snapshot: Snapshot) -> None:
    """Write both indexes with all their labels. ``index_documents.load_index`` reads them."""
    writers = (
        partial(write_comparison_index, labelled=True),
        write_peer_index,
        partial(write_benchmark_index, labelled=True),
    )
    run_concurrently(
        serving.spark, *(partial(write, serving, snapshot) for write in writers)
    )


def _write_index(
    snapshot: Snapshot,
    index_name: str,
    about: DataFrame,
    section: str,
    fragments: list[DataFrame],
) -> None:
    metadata_columns = (
        f"{quote(str(snapshot.id))} AS generated_at",
        f"{CONFIG_VERSION} AS config_version",
    )
    header = about.selectExpr(*metadata_columns, "*").coalesce(1)
    run_concurrently(
        snapshot.spark,
        partial(write_document, header, snapshot.folder, f"{index_name}/{HEADER}"),
        partial(write_fragments, fragments, snapshot.folder, f"{index_name}/{section}"),
    )


def write_hierarchy(serving: Serving, snapshot: Snapshot) -> DataFrame:
    """Write the family hierarchy, its statistics and the cross-suite index. Return the families."""

    def write_families() -> DataFrame:
        rows, *child_tables = serving.fetch(
            "hierarchy_families",
            "family_composites",
            "benchmark_nodes",
            "node_metrics",
            "hierarchy_slices",
        )
        rows = store(rows, "families")
        fragments = documents.build_family_fragments(
            snapshot.stamp(rows), *child_tables
        )
        write_fragments(fragments, snapshot.folder, "hierarchy/families")
        return rows

    def write_cross_suite() -> DataFrame:
        rows = serving.cross_suite_index
        return snapshot.write_document(
            "hierarchy/cross_suite", rows, "benchmark_key", "composite_slug"
        )

    def write_statistics() -> DataFrame:
        return snapshot.write_document("hierarchy/statistics", serving.manifest)

    return run_concurrently(
        serving.spark, write_families, write_cross_suite, write_statistics
    )[0]


def write_all_documents(serving: Serving, snapshot: Snapshot, about: DataFrame) -> None:
    """Write the manifest, headline, hierarchy, comparison index and benchmark index."""
    writers = (
        write_hierarchy,
        write_indexes,
        partial(write_rollups, labelled=True),
        write_signal_headlines,
        write_reproducibility_headline,
        partial(write_manifest, about=about),
    )
    run_concurrently(
        serving.spark, *(partial(write, serving, snapshot) for write in writers)
    )
