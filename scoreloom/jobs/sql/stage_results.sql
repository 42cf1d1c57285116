SELECT
    record_path,
    result_idx,
    composite_slug,
    coalesce(root_id, model_id, model_raw) AS model_key,
    coalesce(benchmark_id, benchmark_raw) AS benchmark_key,
    if(benchmark_id IS NOT NULL AND spellings > 1, lower(benchmark_raw), NULL) AS slice_key,
    coalesce(metric_id, metric_raw) AS metric_key,
    if(source_config = 'score-hub' AND flag = 'false', 'first_party', 'third_party') AS party,
    md5(md5(model_key) || md5(benchmark_key) || md5(concat(slice_key)) || md5(metric_key))
        AS group_id
FROM (
    SELECT
        *,
        r.metric_config.additional_details['raw_verified'] AS flag,
        count(DISTINCT lower(benchmark_raw)) OVER (PARTITION BY benchmark_id) AS spellings
    FROM reported_results
    JOIN raw_entity_names USING (record_path, result_idx)
    JOIN resolve_entities USING (record_path, result_idx)
)
JOIN source_composites USING (source_config)
LEFT JOIN model_roots USING (model_id)
