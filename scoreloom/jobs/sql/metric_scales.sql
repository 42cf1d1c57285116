WITH sides AS (
    SELECT
        record_path,
        result_idx,
        known.lower_is_better AS known_direction,
        r.metric_config.lower_is_better AS told_direction,
        known.metric_unit AS known_unit,
        coalesce(known.metric_unit, r.metric_config.metric_unit) AS unit,
        coalesce(known.min_score, r.metric_config.min_score) AS low,
        coalesce(known.max_score, r.metric_config.max_score) AS high,
        lower(coalesce(nullif(r.metric_config.score_type, ''), known.score_type)) = 'continuous'
            AND low = 0 AND high = 1 AS is_share
    FROM reported_results
    JOIN resolve_entities USING (record_path, result_idx)
    LEFT JOIN canonical_metrics AS known ON known.id = metric_id
)
SELECT
    record_path,
    result_idx,
    low AS min_score,
    high AS max_score,
    coalesce(known_direction, told_direction, false) AS lower_is_better,
    CASE
        WHEN known_direction IS NOT NULL THEN 'registry'
        WHEN told_direction IS NOT NULL THEN 'record'
        ELSE 'default'
    END AS direction_source,
    CASE
        WHEN lower(unit) = 'percentage' THEN 'percent'
        WHEN unit IS NULL AND is_share THEN 'proportion'
        ELSE unit
    END AS metric_unit,
    CASE
        WHEN known_unit IS NOT NULL THEN 'registry'
        WHEN unit IS NOT NULL THEN 'record'
        WHEN is_share THEN 'shape'
        ELSE 'none'
    END AS unit_source
FROM sides
