"""Build the canonical fact and dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scoreloom.functions import jsons, setups
from scoreloom.functions.categories import DEFAULT_CATEGORY
from scoreloom.functions.sql import null_if_empty, quote, collect_sorted_set
from scoreloom.operators import documentation, provenance, taxonomy
from scoreloom.operators.relational import (
    aggregate,
    extend,
    lookup,
    project,
    union_by_name,
    unpivot,
)
from scoreloom.operators.results import RESULT_KEY
from scoreloom.operators.skew import HotKeys

APPEARANCE_KEY = ("composite_slug", "benchmark_key")


def fact_table(
    facts: DataFrame,
    card_profiles: DataFrame,
    group_signals: DataFrame,
    hot_groups: HotKeys,
    keys_only: bool = False,
) -> DataFrame:
    """Enrich each fact with row-level signals and, in a single join, all group-level signals.

    With ``keys_only`` (for materialised facts), only the key columns are joined to groups and
    cards. The output is then joined back to the full rows on the result key, so a downstream
    join on that key can reuse the shuffle.
    """
    group_attrs = group_signals.drop(
        "model_key", "benchmark_key", "scores_by_organization"
    )
    group_attrs = group_attrs.withColumnsRenamed(
        {
            "fact_count": "group_fact_count",
            "threshold": "divergence_threshold",
            "basis": "threshold_basis",
        }
    )

    def join_groups_and_cards(df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        # Join groups first so the long group IDs need not be shuffled in the card join.
        with_groups = provenance.with_provenance(
            hot_groups.lookup(df, group_attrs, row_key)
        )
        return documentation.with_card_summary(with_groups, card_profiles)

    if keys_only:
        lookup_cols = ("group_id", "benchmark_id", "party")
        row_id_cols = {
            "_path": "record_path",
            "_idx": "result_idx",
            "_fact": "xxhash64(fact_id)",
        }
        fact_attrs = join_groups_and_cards(
            project(facts, *lookup_cols, **row_id_cols), list(row_id_cols)
        ).drop(*lookup_cols)
        # Records may share a path, so also compare the fact_id hash. Use XOR because a plain
        # equality would make the hash part of the shuffle key.
        join_condition = "record_path = _path AND result_idx = _idx AND (xxhash64(fact_id) ^ _fact) = 0"
        joined = facts.join(fact_attrs.hint("merge"), expr(join_condition)).drop(
            *row_id_cols
        )
    else:
        joined = join_groups_and_cards(facts, RESULT_KEY)
    enriched = documentation.with_completeness(
        documentation.with_reproducibility(joined)
    )
    trailing_cols = [
        *group_attrs.drop("group_id").columns,
        "is_multi_source",
        "first_party_only",
    ]
    return project(
        enriched,
        *enriched.drop(*trailing_cols).columns,
        *trailing_cols,
        variant_key=setups.variant_key("setup"),
    )


def reported_benchmarks(facts: DataFrame) -> DataFrame:
    """Return the distinct (composite, benchmark) pairs that have facts."""
    return facts.where("benchmark_key IS NOT NULL").select(*APPEARANCE_KEY).distinct()


def appearances(reported: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Return one row per (composite, benchmark), including the parents of reported slices."""
    benchmark_lookup = benchmarks.withColumnRenamed("benchmark_id", "benchmark_key")
    slices = benchmark_lookup.where("is_slice").select("benchmark_key", "parent_id")
    with_parents = unpivot(
        lookup(reported, slices, ["benchmark_key"]),
        ["composite_slug"],
        [
            {"benchmark_key": "benchmark_key", "has_facts": "true"},
            {"benchmark_key": "parent_id", "has_facts": "false"},
        ],
    )
    deduplicated = aggregate(
        with_parents.where("benchmark_key IS NOT NULL"),
        APPEARANCE_KEY,
        has_facts="bool_or(has_facts)",
    )
    return extend(
        lookup(deduplicated, benchmark_lookup, ["benchmark_key"]),
        display_name="coalesce(display_name, benchmark_key)",
        is_slice="coalesce(is_slice, false)",
    )


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category`` by ``benchmark_key``, falling back to the default category."""
    category_lookup = project(categories, "category", benchmark_key="benchmark_id")
    category = f"coalesce(category, {quote(DEFAULT_CATEGORY)})"
    return extend(lookup(df, category_lookup, ["benchmark_key"]), category=category)


def with_card_and_category(
    appearance_rows: DataFrame, categories: DataFrame, card_profiles: DataFrame
) -> DataFrame:
    """Add the benchmark's category and card fields to each appearance."""
    cards = card_profiles.drop("card_gaps", "data_share")
    benchmark_attrs = categories.drop("matched_on").join(cards, "benchmark_id", "left")
    benchmark_attrs = benchmark_attrs.withColumnRenamed("benchmark_id", "benchmark_key")
    return extend(
        lookup(appearance_rows, benchmark_attrs, ["benchmark_key"]),
        category=f"coalesce(category, {quote(DEFAULT_CATEGORY)})",
        has_card="card_key IS NOT NULL",
        flagged_count="coalesce(flagged_count, 0)",
    )


def benchmarks_dim(
    enriched_appearances: DataFrame, enriched_facts: DataFrame
) -> DataFrame:
    """Build the benchmark dimension: appearances with their benchmark's max ``card_missing_count``."""
    missing_counts = aggregate(
        enriched_facts, ["benchmark_key"], card_missing_count="max(card_missing_count)"
    )
    return lookup(enriched_appearances, missing_counts, ["benchmark_key"])


def composites_dim(facts: DataFrame, source_composites: DataFrame) -> DataFrame:
    """Build the composite dimension with each composite's sources and leaderboard count.

    Composites without a benchmark are excluded.
    """
    leaderboard_key = "IF(benchmark_key IS NULL OR metric_key IS NULL, NULL, (benchmark_key, metric_key))"
    composites = aggregate(
        facts,
        ["composite_slug"],
        source_configs=collect_sorted_set("source_config"),
        evals_count=f"count(DISTINCT {leaderboard_key})",
        is_live="count(benchmark_key) > 0",
    )
    non_empty = extend(composites.where("is_live"), source_config="source_configs[0]")
    composite_names = source_composites.select("source_config", "composite_name")
    return non_empty.join(composite_names, "source_config", "left").select(
        "composite_slug", "composite_name", "source_configs", "evals_count"
    )


def families_dim(
    facts: DataFrame, benchmarks: DataFrame, families: DataFrame
) -> DataFrame:
    """Build the family dimension, listing only member benchmarks that have facts.

    A non-slice benchmark that is not listed in any family forms its own family.
    """
    memberships = taxonomy.explode_family_benchmarks(families).select(
        "family_id", "benchmark_id"
    )
    standalone = project(
        benchmarks.where("NOT is_slice").join(memberships, "benchmark_id", "left_anti"),
        "benchmark_id",
        family_id="benchmark_id",
        own_name="display_name",
    )
    with_facts = union_by_name(memberships, standalone).join(
        facts.select("benchmark_id").distinct(), "benchmark_id", "left_semi"
    )
    family_members = aggregate(
        with_facts,
        ["family_id"],
        members=collect_sorted_set("benchmark_id"),
        own_name="max(own_name)",
    )
    curated_names = project(
        families,
        family_id="id",
        curated_name=f"coalesce({null_if_empty('display_name')}, id)",
    )
    return project(
        family_members.join(curated_names, "family_id", "left"),
        "family_id",
        family_name="coalesce(curated_name, own_name, family_id)",
        members="members",
    )


def models_dim(facts: DataFrame, models: DataFrame, orgs: DataFrame) -> DataFrame:
    """Build the model dimension: root models with their raw IDs, variants and registry metadata."""
    reported_models = aggregate(
        facts.where("model_key IS NOT NULL"),
        ["model_key"],
        raw_model_ids=collect_sorted_set("model_raw"),
        leaf_model_ids=collect_sorted_set("model_id"),
        variant_keys=collect_sorted_set("coalesce(model_id, model_raw)"),
    )
    registry_models = models.selectExpr(
        "* EXCEPT (id)", "id AS model_id", "id AS model_key"
    )
    developers = project(
        orgs,
        org_id="id",
        org_name="display_name",
        org_kind="kind",
        org_parent_id="parent_org_id",
        org_website="website",
        org_hub_account="hf_org",
    )
    return extend(
        lookup(
            reported_models.join(registry_models, "model_key", "left"),
            developers,
            ["org_id"],
        ),
        display_name="coalesce(display_name, get(raw_model_ids, 0))",
        developer="coalesce(org_name, developer)",
        review_status="coalesce(review_status, 'unresolved')",
        input_modalities=jsons.array_at(
            jsons.parse("input_modalities"), element_type="string"
        ),
        output_modalities=jsons.array_at(
            jsons.parse("output_modalities"), element_type="string"
        ),
    )
