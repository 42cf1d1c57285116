"""Detect score divergence between comparable facts, across setups and across organisations."""

from pyspark.sql import DataFrame

from scoreloom.functions import jsons, metrics, setups, text
from scoreloom.functions.sql import quote, struct
from scoreloom.operators import ranking
from scoreloom.operators.relational import (
    aggregate,
    extend,
    lookup,
    project,
    unpivot,
    with_group_aggregates,
)
from scoreloom.operators.sieve import Sieve
from scoreloom.runtime.session import hot_group_rows
from scoreloom.runtime.sizing import row_count_upper_bound

_ORG_KEY = ("group_id", "org_key")
_REPRESENTATIVE_ORDER = ("score", "evaluation_id", "record_path", "result_idx")


def filter_comparable_facts(facts: DataFrame) -> DataFrame:
    """Keep facts with non-null model, benchmark and metric keys."""
    return facts.where(
        "model_key IS NOT NULL AND benchmark_key IS NOT NULL AND metric_key IS NOT NULL"
    )


def variant_divergence(facts: DataFrame) -> DataFrame:
    """Flag groups whose setups differ and whose score range exceeds the scale's threshold.

    The check does not apply when all setups are identical, so the flag is null, not false.
    """
    # group_id determines the model and benchmark. Grouping by it alone lets a downstream join on
    # group_id reuse this shuffle.
    group_stats = aggregate(
        filter_comparable_facts(facts),
        ["group_id"],
        model_key="min(model_key)",
        benchmark_key="min(benchmark_key)",
        fact_count="count(*)",
        unit="max(metric_unit)",
        minimum="max(min_score)",
        maximum="max(max_score)",
        spread="max(score) - min(score)",
        differing_fields=setups.differing_fields("setup"),
    )
    with_basis = extend(
        group_stats, basis=metrics.threshold_basis("unit", "minimum", "maximum")
    )
    with_threshold = extend(
        with_basis,
        threshold=metrics.divergence_threshold("basis", "minimum", "maximum"),
        magnitude="IF(size(differing_fields) > 0, spread, NULL)",
    )
    flagged = extend(with_threshold, has_variant_divergence="magnitude > threshold")
    return flagged.drop("unit", "minimum", "maximum", "spread")


def get_varying_setup_values(facts: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the distinct values of each setup field that varies within a group.

    Each value keeps the original representation from the first fact that reported it.
    """
    varying_groups = variants.where("size(differing_fields) > 0").select(
        "group_id", "differing_fields"
    )
    field_values = unpivot(
        lookup(filter_comparable_facts(facts), varying_groups, ["group_id"], "inner"),
        ["group_id", "differing_fields", "record_path", "result_idx"],
        (
            {
                "field": quote(field),
                "fingerprint": f"setup.{field}",
                "original_value": f"IF(array_contains(differing_fields, {quote(field)}),"
                f" {jsons.to_json_text(f'reported_setup.{field}')}, NULL)",
            }
            for field in setups.SETUP_FIELDS
        ),
    )
    distinct_values = aggregate(
        field_values.where("original_value IS NOT NULL"),
        ["group_id", "field", "fingerprint"],
        first_fact=f"min({struct('record_path', 'result_idx', 'original_value')})",
        fact_count="count(*)",
    )
    return distinct_values.select("group_id", "field", "first_fact.*", "fact_count")


def with_value_order(setup_values: DataFrame) -> DataFrame:
    """Add ``value_order``, a row number per group and field, to ``get_varying_setup_values`` rows."""
    numbered = ranking.with_row_numbers(
        setup_values, ["group_id", "field"], ["record_path", "result_idx"]
    )
    return extend(numbered, value_order="int(position)").drop("position")


def prefilter_multi_org_facts(facts: DataFrame) -> DataFrame:
    """Prune most single-organisation groups from materialised facts.

    The filter is approximate, and small inputs are returned unchanged.
    """
    if row_count_upper_bound(facts) <= hot_group_rows(facts.sparkSession):
        return facts
    org_facts = filter_comparable_facts(facts).where("org_key IS NOT NULL")
    return Sieve.of(org_facts, "group_id", having="min(org_key) <> max(org_key)").split(
        facts
    )[0]


def organisation_scores(facts: DataFrame) -> DataFrame:
    """Return the median score and lower-median run per group and non-null organisation."""
    org_facts = filter_comparable_facts(facts).where("org_key IS NOT NULL")
    org_facts = project(
        org_facts, *_ORG_KEY, *_REPRESENTATIVE_ORDER, "org_raw", "setup"
    )
    run_struct = struct(*_REPRESENTATIVE_ORDER, "setup")
    org_stats = aggregate(
        ranking.with_median_candidates(org_facts, _ORG_KEY, _REPRESENTATIVE_ORDER),
        _ORG_KEY,
        first_name="min_by(org_raw, record_path)",
        fact_count="count(*)",
        # Collect scores separately so median-only queries avoid shuffling the wide run structs.
        scores="sort_array(collect_list(IF(median_candidate, score, NULL)))",
        runs=f"sort_array(collect_list(IF(median_candidate, {run_struct}, NULL)))",
    )
    median_run = ranking.array_lower_median("runs")
    return project(
        org_stats,
        *_ORG_KEY,
        "fact_count",
        org_name=text.collapse_whitespace("first_name"),
        median_score=ranking.array_median("scores"),
        record_path=f"{median_run}.record_path",
        result_idx=f"{median_run}.result_idx",
        setup=f"{median_run}.setup",
    )


def filter_multi_org_groups(org_scores: DataFrame) -> DataFrame:
    """The ``organisation_scores`` of groups with at least two organisations."""
    with_org_count = with_group_aggregates(
        org_scores, ["group_id"], org_count="count(*)"
    )
    return with_org_count.where("org_count > 1")


def compute_organisation_spread(org_scores: DataFrame) -> DataFrame:
    """Compute the range of median scores and differing setup fields per multi-organisation group."""
    return aggregate(
        org_scores,
        ["group_id"],
        org_count="count(*)",
        scores_by_organization="map_from_entries("
        "sort_array(collect_list(struct(org_name, median_score))))",
        cross_party_magnitude="max(median_score) - min(median_score)",
        cross_party_differing_fields=setups.differing_fields("setup"),
    ).where("org_count > 1")


def divergences(variants: DataFrame, org_spreads: DataFrame) -> DataFrame:
    """Combine the variant and cross-party divergence checks per group, using the same threshold."""
    joined = variants.withColumnsRenamed(
        {
            "magnitude": "variant_magnitude",
            "differing_fields": "variant_differing_fields",
        }
    ).join(org_spreads, "group_id", "left")
    return extend(
        joined, has_cross_party_divergence="cross_party_magnitude > threshold"
    )
