-- Every result with its fate: 'no_score', 'sentinel', 'duplicate' or 'kept'.
WITH screened AS (
    SELECT
        *,
        CASE
            WHEN score IS NULL THEN 'no_score'
            WHEN score <> -1 THEN NULL
            WHEN metric_unit IN ('proportion', 'percent') OR min_score > -1 THEN 'sentinel'
            WHEN metric_unit IS NOT NULL OR min_score IS NOT NULL THEN NULL
            WHEN benchmark_key IS NULL OR metric_key IS NULL THEN NULL
            WHEN bool_or(score BETWEEN 0 AND 1) OVER (PARTITION BY benchmark_key, metric_key)
                THEN 'sentinel'
        END AS flaw
    FROM stage_results
    JOIN explode_results USING (record_path, result_idx)
    JOIN metric_scales USING (record_path, result_idx)
    JOIN (SELECT record_path, retrieved_timestamp FROM eval_records) USING (record_path)
)
SELECT
    *,
    CASE
        WHEN flaw IS NOT NULL THEN flaw
        WHEN fact_id IS NULL OR row_number() OVER newest_first = 1 THEN 'kept'
        ELSE 'duplicate'
    END AS fate
FROM screened
WINDOW newest_first AS (
    PARTITION BY fact_id, flaw ORDER BY retrieved_timestamp DESC, record_path DESC
)
