SELECT
    entity_type,
    canonical_id,
    count(DISTINCT raw_name) AS raw_count,
    CAST(row_number() OVER most_first AS INTEGER) AS position
FROM resolved_names
JOIN clean_facts USING (record_path, result_idx)
WHERE canonical_id IS NOT NULL
GROUP BY entity_type, canonical_id
HAVING raw_count > 5
WINDOW most_first AS (PARTITION BY entity_type ORDER BY raw_count DESC, canonical_id)
QUALIFY position <= 20
