SELECT
    record_path,
    result_idx,
    model_info.id AS model_raw,
    trim(r.evaluation_name, ' ') AS benchmark_raw,
    trim(string_split(metric_label, ' on ')[1], ' ') AS metric_raw,
    source_metadata.source_organization_name AS org_raw,
    nullif(trim(concat(eval_library.name, ' ', told_version), ' '), '') AS harness_raw
FROM (
    SELECT
        *,
        coalesce(
            r.metric_config.evaluation_description, r.metric_config.metric_name, r.evaluation_name
        ) AS metric_label,
        regexp_replace(eval_library.version, '(?i)^ *unknown *$', '') AS told_version
    FROM reported_results
)
