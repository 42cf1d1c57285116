SELECT
    record_path,
    result_idx,
    source_config,
    evaluation_id,
    left(sha256(nullif(evaluation_id, '') || ':' || result_idx), 16) AS fact_id,
    coalesce(r.evaluation_result_id, evaluation_id || '#' || result_idx) AS result_id,
    r.evaluation_result_id IS NULL AND taken IS NOT NULL AS id_collision,
    if(isfinite(r.score_details.score), r.score_details.score, NULL) AS score
FROM reported_results
LEFT JOIN (SELECT DISTINCT r.evaluation_result_id AS taken FROM reported_results)
    ON taken = evaluation_id || '#' || result_idx
