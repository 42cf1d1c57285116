"""Data quality checks that a fact table must pass before it is published."""

from pyspark.sql import DataFrame

from scoreloom.functions.sql import Sql, quote
from scoreloom.operators.comparability import filter_comparable_facts
from scoreloom.operators.relational import aggregate, cross_join_single_rows, unpivot
from scoreloom.operators.resolution import ENTITY_TYPES

MIN_RESOLVED_SHARE = 0.5
MAX_SINGLETON_SHARE = 0.8

# Condition that each hard check's observed value must satisfy. All other checks are informational.
HARD_THRESHOLDS = {
    "duplicate_fact_ids": "= 0",
    "model_resolution": f">= {MIN_RESOLVED_SHARE}",
    "benchmark_resolution": f">= {MIN_RESOLVED_SHARE}",
    "metric_resolution": f">= {MIN_RESOLVED_SHARE}",
    "org_resolution": f">= {MIN_RESOLVED_SHARE}",
    "singleton_groups": f"<= {MAX_SINGLETON_SHARE}",
}


def _share(condition: Sql) -> Sql:
    return f"coalesce(try_divide(count_if({condition}), count(*)), 0d)"


def run_quality_checks(facts: DataFrame) -> DataFrame:
    """Return one row per check with its ``observed`` value and ``is_hard`` and ``passed`` flags."""
    group_sizes = aggregate(
        filter_comparable_facts(facts), ["group_id"], size="count(*)"
    )
    observed = cross_join_single_rows(
        aggregate(facts, [], duplicate_fact_ids="count(*) - count(DISTINCT fact_id)"),
        aggregate(
            facts,
            [],
            null_fact_ids="count_if(fact_id IS NULL)",
            **{
                f"{entity}_resolution": _share(f"{entity}_id IS NOT NULL")
                for entity in ENTITY_TYPES
            },
        ),
        aggregate(group_sizes, [], singleton_groups=_share("size = 1")),
    )
    checks = (
        {
            "check_name": quote(name),
            "observed": f"double({name})",
            "is_hard": str(name in HARD_THRESHOLDS),
            "passed": (
                f"{name} {HARD_THRESHOLDS[name]}" if name in HARD_THRESHOLDS else "true"
            ),
        }
        for name in observed.columns
    )
    return unpivot(observed, [], checks)
