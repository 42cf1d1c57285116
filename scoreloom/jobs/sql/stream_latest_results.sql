SELECT DISTINCT ON (evaluation_id, result_idx)
    evaluation_id,
    result_idx,
    record_path,
    retrieved_timestamp,
    model_info.id AS model_raw,
    r.evaluation_name AS evaluation_name,
    r.score_details.score AS score
FROM reported_results
WHERE evaluation_id <> '' AND isfinite(r.score_details.score)
ORDER BY retrieved_timestamp DESC, record_path DESC
