SELECT
    record_path,
    result_idx,
    max(canonical_id) FILTER (entity_type = 'model') AS model_id,
    max(canonical_id) FILTER (entity_type = 'benchmark') AS benchmark_id,
    max(canonical_id) FILTER (entity_type = 'metric') AS metric_id,
    max(canonical_id) FILTER (entity_type = 'org') AS org_id,
    max(canonical_id) FILTER (entity_type = 'harness') AS harness_id,
    max(strategy) FILTER (entity_type = 'model') AS model_strategy,
    max(strategy) FILTER (entity_type = 'benchmark') AS benchmark_strategy,
    max(strategy) FILTER (entity_type = 'metric') AS metric_strategy,
    max(strategy) FILTER (entity_type = 'org') AS org_strategy,
    max(strategy) FILTER (entity_type = 'harness') AS harness_strategy
FROM resolved_names
GROUP BY ALL
