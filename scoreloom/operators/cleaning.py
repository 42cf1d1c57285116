"""Clean staged results into facts by filtering out unusable scores and deduplicating."""

from pyspark.sql import DataFrame

from scoreloom.functions import metrics
from scoreloom.functions.sql import Sql
from scoreloom.operators.relational import (
    aggregate,
    extend,
    first_row_per_group,
    fill_null_counts,
)

# Result columns required for cleaning, in addition to the keys and the metric scale columns.
CLEANING_INPUTS = (
    "record_path",
    "result_idx",
    "fact_id",
    "retrieved_timestamp",
    "score",
)

# Results with a null fact_id are never duplicates, so they fall back to a per-result key.
DEDUP_KEY = "coalesce(fact_id, concat(string(result_idx), '@', record_path))"
LATEST_FIRST = ("retrieved_timestamp DESC", "record_path DESC")


def is_sentinel_score(is_proportion: Sql = "scored_as_share") -> Sql:
    """Return a predicate matching the -1 sentinel that some sources report for a failed run.

    A -1 is a sentinel if it is invalid on the metric's scale. If the scale is unknown, it is a
    sentinel when the same metric has other scores between 0 and 1.
    """
    inferred_proportion = (
        f"metric_unit IS NULL AND min_score IS NULL AND {is_proportion}"
    )
    out_of_range = f"metric_unit IN ('proportion', 'percent') OR min_score > -1 OR ({inferred_proportion})"
    return f"coalesce(score = -1 AND ({out_of_range}), false)"


def clean_results(
    staged: DataFrame, unique_results: DataFrame | None = None
) -> DataFrame:
    """Drop null and sentinel scores, keep the latest row per fact, and flag scale anomalies.

    ``unique_results`` holds additional staged results known to have no duplicates. They skip
    deduplication to avoid a shuffle.
    """
    has_valid_score = f"score IS NOT NULL AND NOT {is_sentinel_score()}"
    latest = first_row_per_group(
        staged.where(has_valid_score), [DEDUP_KEY], LATEST_FIRST
    )
    if unique_results is not None:
        latest = latest.unionByName(unique_results.where(has_valid_score))
    is_anomaly = metrics.is_scale_anomaly(
        "score", "metric_unit", "min_score", "max_score"
    )
    return extend(latest, scale_anomaly=is_anomaly).drop("scored_as_share")


def drop_report(sources: DataFrame, staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the results dropped by each step of ``clean_results``, per source."""
    staged_counts = aggregate(
        staged,
        ["source_config"],
        results="count(*)",
        dropped_no_score="count_if(score IS NULL)",
        dropped_sentinel=f"count_if({is_sentinel_score()})",
    )
    fact_counts = aggregate(facts, ["source_config"], kept="count(*)")
    counts = fill_null_counts(
        sources.select("source_config", "records")
        .join(staged_counts, "source_config", "left")
        .join(fact_counts, "source_config", "left"),
        ["results", "dropped_no_score", "dropped_sentinel", "kept"],
    )
    return counts.selectExpr(
        "* EXCEPT (kept)",
        "results - dropped_no_score - dropped_sentinel - kept AS dropped_duplicate",
        "kept",
    )
