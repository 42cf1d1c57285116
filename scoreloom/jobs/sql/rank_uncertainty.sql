WITH reported AS (
    SELECT
        cells.*,
        (doubt.confidence_interval.upper - doubt.confidence_interval.lower) / 2 AS half_interval,
        1.96::DOUBLE * doubt.standard_error.value AS from_error
    FROM leaderboard_cells AS cells
    JOIN (
        SELECT record_path, result_idx, r.score_details.uncertainty AS doubt FROM reported_results
    ) USING (record_path, result_idx)
),
intervals AS (
    SELECT
        composite_slug, model_key, benchmark_key, metric_key, score, total,
        [x FOR x IN [half_interval, from_error] IF isfinite(x) AND x >= 0][1] AS margin,
        score - coalesce(margin, 0) AS low,
        score + coalesce(margin, 0) AS high,
        bool_or(lower_is_better) OVER board AS is_lower
    FROM reported
    WINDOW board AS (PARTITION BY composite_slug, benchmark_key, metric_key)
)
SELECT
    composite_slug, own.model_key, benchmark_key, metric_key, own.score, own.margin,
    1 + count(*) FILTER (if(own.is_lower, other.high < own.low, other.low > own.high)) AS best_rank,
    count(*) FILTER (if(own.is_lower, other.low <= own.high, other.high >= own.low)) AS worst_rank
FROM intervals AS own
JOIN intervals AS other USING (composite_slug, benchmark_key, metric_key)
GROUP BY ALL
