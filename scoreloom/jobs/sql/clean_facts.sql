SELECT
    record_path, result_idx, fact_id, composite_slug, model_key, benchmark_key, slice_key,
    metric_key, party, group_id, score, metric_unit, min_score, max_score, lower_is_better,
    score < greatest(min_score, if(metric_unit = 'proportion', 0, score))
        OR score > least(max_score, if(metric_unit = 'proportion', 1, score)) AS scale_anomaly
FROM judged_results
WHERE fate = 'kept'
