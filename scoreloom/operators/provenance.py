"""Count the organisations that report results for each model and benchmark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.operators.comparability import filter_comparable_facts
from scoreloom.operators.relational import aggregate, extend
from scoreloom.operators.skew import HotKeys

_MODEL_BENCHMARK_KEY = ("model_key", "benchmark_key")

# The record's declared evaluator relationship, with null and 'other' mapped to 'unspecified'.
DECLARED_TYPE = "coalesce(nullif(declared_relationship, 'other'), 'unspecified')"


def hot_pairs(facts: DataFrame) -> HotKeys:
    """Find skewed (model, benchmark) keys that have too many facts for one task."""
    return HotKeys.find(facts, _MODEL_BENCHMARK_KEY)


def with_reporting_orgs(
    df: DataFrame, row_key: Sequence[str], facts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add the number of organisations in ``facts`` that report each row's model and benchmark."""
    org_counts = aggregate(
        filter_comparable_facts(facts),
        _MODEL_BENCHMARK_KEY,
        reporting_orgs="count(DISTINCT org_key)",
    )
    joined = hot_keys.lookup(df, org_counts, row_key)
    return extend(joined, reporting_orgs="IF(group_id IS NULL, NULL, reporting_orgs)")


def with_provenance(facts: DataFrame) -> DataFrame:
    """Add the provenance flags to facts with ``reporting_orgs``; null for facts in no group."""
    return extend(
        facts,
        is_multi_source="reporting_orgs > 1",
        first_party_only="IF(group_id IS NULL, NULL, party = 'first_party' AND reporting_orgs = 1)",
    )
