-- One row per result and entity type, with the best alias for its raw name.
WITH names AS (
    SELECT
        record_path,
        result_idx,
        source_config,
        unnest(['model', 'benchmark', 'metric', 'org', 'harness']) AS entity_type,
        unnest([model_raw, benchmark_raw, metric_raw, org_raw, harness_raw]) AS raw_name
    FROM raw_entity_names
    JOIN eval_records USING (record_path)
)
SELECT
    names.*,
    canonical_id,
    CASE
        WHEN canonical_id IS NULL THEN 'no_match'
        WHEN raw_value = raw_name THEN 'exact'
        ELSE 'normalized'
    END AS strategy
FROM names
LEFT JOIN usable_aliases AS alias
    ON alias.entity_type = names.entity_type
    AND normal_form = trim(regexp_replace(lower(raw_name), '[^a-z0-9]+', '_', 'g'), '_')
    AND (normal_form <> '' OR raw_value = raw_name)
    AND coalesce(alias.source_config = names.source_config, true)
QUALIFY row_number() OVER (
    PARTITION BY record_path, result_idx, names.entity_type
    ORDER BY raw_value <> raw_name, alias.source_config IS NULL, canonical_id
) = 1
