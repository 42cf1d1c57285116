"""Single-pass, bounded-memory approximate statistics for profiling a very large corpus."""

from pyspark.sql import DataFrame

from scoreloom.functions.sql import Sql
from scoreloom.operators.relational import aggregate, extend, unpivot

# 2^14 registers give a standard error of 0.8 percent; small sets are counted almost exactly.
_HLL_LG_CONFIG_K = 14

# Maximum rank error of a quantile, as a fraction of the group size.
_RANK_ERROR = 0.001
_PERCENTILES = (10, 50, 90, 99)


def _hll_sketch(*columns: str) -> Sql:
    # Hash first so the sketch accepts column pairs and counts empty strings, which it would skip.
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return f"hll_sketch_agg(IF({all_not_null}, xxhash64({', '.join(columns)}), NULL), {_HLL_LG_CONFIG_K})"


def estimate_distinct_counts(results: DataFrame) -> DataFrame:
    """Estimate distinct models, evaluation names and their pairs, per source and overall."""
    sketches = {
        "model_count": _hll_sketch("model_raw"),
        "benchmark_count": _hll_sketch("evaluation_name"),
        "pair_count": _hll_sketch("model_raw", "evaluation_name"),
    }
    per_source = aggregate(
        results, ["source_config"], result_count="count(*)", **sketches
    )
    scoped = unpivot(
        per_source,
        ["result_count", *sketches],
        [
            {"scope": "'source'", "source_config": "source_config"},
            {"scope": "'overall'", "source_config": "''"},
        ],
    )
    overall_placeholder = results.sparkSession.sql(
        "SELECT 'overall' AS scope, '' AS source_config"
    )
    return aggregate(
        scoped.unionByName(overall_placeholder, allowMissingColumns=True),
        ["scope", "source_config"],
        result_count="coalesce(sum(result_count), 0)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}, true))"
            for name in sketches
        },
    )


def estimate_score_quantiles(facts: DataFrame) -> DataFrame:
    """Return the exact score range and approximate percentiles per benchmark and metric."""
    probabilities = ", ".join(f"{percentile / 100}d" for percentile in _PERCENTILES)
    summary = aggregate(
        facts.where("benchmark_key IS NOT NULL AND metric_key IS NOT NULL"),
        ["benchmark_key", "metric_key"],
        fact_count="count(*)",
        lowest="min(score)",
        highest="max(score)",
        quantiles=f"percentile_approx(score, array({probabilities}), {round(1 / _RANK_ERROR)})",
    )
    columns = {
        f"p{percentile}": f"quantiles[{index}]"
        for index, percentile in enumerate(_PERCENTILES)
    }
    return extend(summary, **columns).drop("quantiles")
