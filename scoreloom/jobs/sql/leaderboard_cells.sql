WITH pooled AS (
    SELECT
        composite_slug,
        model_key,
        benchmark_key,
        metric_key,
        count(*) AS fact_count,
        count(*) FILTER (party = 'first_party') AS own,
        if(own > 0, own, fact_count) AS counted,
        list(score ORDER BY party, score) AS scores,
        first(
            struct_pack(record_path, result_idx, metric_unit, lower_is_better)
            ORDER BY party, evaluation_id, record_path, result_idx
        ) AS shown
    FROM attributed_facts
    WHERE group_id IS NOT NULL
    GROUP BY composite_slug, model_key, benchmark_key, metric_key
),
cells AS (
    SELECT
        * EXCLUDE (own, counted, scores, shown),
        (scores[(counted + 1) // 2] + scores[counted // 2 + 1]) / 2 AS score,
        CASE own WHEN 0 THEN 'third' WHEN fact_count THEN 'self' ELSE 'both' END AS coverage,
        shown.*
    FROM pooled
)
SELECT
    *,
    row_number() OVER (board ORDER BY if(lower_is_better, score, -score), model_key) AS position,
    count(*) OVER board AS total,
    1 - (position - 1) / nullif(total - 1, 0) AS percentile
FROM cells
WINDOW board AS (PARTITION BY composite_slug, benchmark_key, metric_key)
