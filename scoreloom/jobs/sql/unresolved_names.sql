SELECT
    entity_type,
    raw_name,
    count(*) AS miss_count,
    CAST(row_number() OVER (same_type ORDER BY count(*) DESC, raw_name) AS INTEGER) AS position,
    CAST(sum(count(*)) OVER same_type AS BIGINT) AS total_misses,
    count(*) OVER same_type AS distinct_names
FROM resolved_names
WHERE canonical_id IS NULL AND trim(raw_name, ' ') <> ''
GROUP BY entity_type, raw_name
WINDOW same_type AS (PARTITION BY entity_type)
QUALIFY position <= 10
