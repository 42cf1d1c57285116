"""Data-quality reports for warehouse operators and registry curators."""

from pyspark.sql import DataFrame

from scoreloom.functions.sql import quote, collect_sorted_set
from scoreloom.operators import resolution
from scoreloom.operators.comparability import filter_comparable_facts
from scoreloom.operators.provenance import DECLARED_TYPE
from scoreloom.operators.relational import (
    aggregate,
    create_label_table,
    extend,
    lookup,
    project,
    cross_join_single_rows,
    union_by_name,
    top_n_per_group,
    unpivot,
    with_group_aggregates,
    fill_null_counts,
)
from scoreloom.operators.resolution import ENTITY_TYPES
from scoreloom.operators.staging import AGGREGATOR_SOURCE

_MEASUREMENT_KEY = ("model_key", "benchmark_key", "metric_key")


def build_run_summary(documented_facts: DataFrame, divergences: DataFrame) -> DataFrame:
    """Build a single-row summary of a run's data-quality metrics."""
    return cross_join_single_rows(
        aggregate(
            documented_facts,
            [],
            fact_count="count(*)",
            **{
                f"unresolved_{entity_type}": f"count_if({entity_type}_id IS NULL)"
                for entity_type in ENTITY_TYPES
            },
            resolved_triples="count(DISTINCT model_id, benchmark_id, metric_id)",
            scale_anomalies="count_if(scale_anomaly)",
            completeness_avg="avg(completeness_score)",
            completeness_min="min(completeness_score)",
            completeness_max="max(completeness_score)",
            no_partial_rate="avg(int(NOT has_partial))",
        ),
        aggregate(
            divergences,
            [],
            variant_checked="count(has_variant_divergence)",
            variant_divergent="count_if(has_variant_divergence)",
            cross_party_checked="count(has_cross_party_divergence)",
            cross_party_divergent="count_if(has_cross_party_divergence)",
        ),
    )


def top_unresolved_names(unresolved_names: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent unresolved names per entity type, with per-type totals."""
    totals = aggregate(
        unresolved_names,
        ["entity_type"],
        total_misses="sum(miss_count)",
        distinct_names="count(*)",
    )
    top_names = top_n_per_group(
        unresolved_names, ["entity_type"], ["miss_count DESC", "raw_name"], limit
    )
    return top_names.join(totals, "entity_type")


def top_aliased_ids(facts: DataFrame, threshold: int, limit: int) -> DataFrame:
    """Return the top ``limit`` ids per entity type whose raw name count exceeds ``threshold``."""
    resolved_names = resolution.unpivot_entity_types(facts, ENTITY_TYPES).where(
        "canonical_id IS NOT NULL"
    )
    raw_name_counts = aggregate(
        resolved_names,
        ["entity_type", "canonical_id"],
        raw_count="count(DISTINCT raw_name)",
    ).where(f"raw_count > {threshold}")
    return top_n_per_group(
        raw_name_counts, ["entity_type"], ["raw_count DESC", "canonical_id"], limit
    )


def scale_anomalies(facts: DataFrame) -> DataFrame:
    """Find the combinations of unit and metric kind that have out-of-range scores."""
    return aggregate(
        facts,
        ["metric_unit", "metric_kind"],
        fact_count="count(*)",
        anomaly_count="count_if(scale_anomaly)",
        anomaly_rate="count_if(scale_anomaly) / count(*)",
        below_min="count_if(score < min_score)",
        above_max="count_if(score > max_score)",
    ).where("anomaly_count > 0")


def unit_conflicts(facts: DataFrame, variants: DataFrame) -> DataFrame:
    """Find mixed-unit measurements and count their facts checked against another unit's threshold."""
    unit_counts = aggregate(
        filter_comparable_facts(facts),
        [*_MEASUREMENT_KEY, "group_id", "metric_unit"],
        facts="count(*)",
    )
    checked_groups = variants.where("has_variant_divergence IS NOT NULL").select(
        "group_id", "basis"
    )

    def count_checked_facts(unit: str, basis: str) -> str:
        return (
            f"sum(IF(metric_unit = {quote(unit)} AND basis = {quote(basis)}, facts, 0))"
        )

    return aggregate(
        lookup(unit_counts, checked_groups, ["group_id"]),
        _MEASUREMENT_KEY,
        units=collect_sorted_set("metric_unit"),
        fact_count="sum(facts)",
        percent_as_proportion=count_checked_facts("percent", "proportion"),
        proportion_as_percent=count_checked_facts("proportion", "percent"),
    ).where("size(units) > 1")


def compute_verified_flag_coverage(
    facts: DataFrame, aggregator: str = AGGREGATOR_SOURCE
) -> DataFrame:
    """Count true, false and missing ``raw_verified`` flags for the aggregator and other sources.

    The flag is used to assign a fact's party.
    """
    source_group = f"IF(source_config = {quote(aggregator)}, 'aggregator', 'other')"
    count_exprs = {
        "fact_count": "count(*)",
        "verified_true": "count_if(flag = 'true')",
        "verified_false": "count_if(flag = 'false')",
        "verified_missing": "count_if(flag IS NULL OR flag NOT IN ('true', 'false'))",
    }
    flags = project(facts, source_group=source_group, flag="lower(raw_verified)")
    groups = create_label_table(
        facts.sparkSession, "source_group", ["aggregator", "other"]
    )
    group_counts = groups.join(
        aggregate(flags, ["source_group"], **count_exprs), "source_group", "left"
    )
    return fill_null_counts(group_counts, count_exprs)


def count_declared_parties(facts: DataFrame) -> DataFrame:
    """Count facts by source, declared relationship and assigned party."""
    return aggregate(
        extend(facts, declared_type=DECLARED_TYPE),
        ["source_config", "declared_type", "party"],
        fact_count="count(*)",
    )


def with_party_shares(party_counts: DataFrame) -> DataFrame:
    """Add each row's share of its source's facts and whether the declared type was overridden.

    ``party_counts`` is the output of ``count_declared_parties``.
    """
    return extend(
        with_group_aggregates(
            party_counts, ["source_config"], source_total="sum(fact_count)"
        ),
        share="fact_count / source_total",
        overridden="declared_type <> party",
    ).drop("source_total")


def summarise_metadata_origins(results: DataFrame, categories: DataFrame) -> DataFrame:
    """Count how often each metadata field was curated, taken from the record or inferred."""

    def unpivot_origins(rows: DataFrame, **columns: str) -> DataFrame:
        projections = (
            {"field": quote(field), "origin": column}
            for field, column in columns.items()
        )
        return unpivot(rows, [], projections)

    counts = aggregate(
        union_by_name(
            unpivot_origins(
                results,
                metric_unit="unit_source",
                lower_is_better="direction_source",
                metric_kind="kind_source",
            ),
            unpivot_origins(
                categories, category="category", category_basis="matched_on"
            ),
        ),
        ["field", "origin"],
        row_count="count(*)",
    )
    # The window partitions are small: no field has more than five origins.
    return extend(counts, share="row_count / sum(row_count) OVER (PARTITION BY field)")
