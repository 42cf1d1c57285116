SELECT
    entity_type,
    source_config,
    raw_value,
    canonical_id,
    trim(regexp_replace(lower(raw_value), '[^a-z0-9]+', '_', 'g'), '_') AS normal_form
FROM entity_aliases
WHERE status = 'active'
    AND canonical_id IS NOT NULL
    AND trim(raw_value, ' ') <> ''
    AND entity_type IN ('model', 'benchmark', 'metric', 'org', 'harness')
