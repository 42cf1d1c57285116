SELECT
    entity_type,
    source_config,
    normal_form,
    count(*) AS alias_count,
    count(DISTINCT canonical_id) AS id_count,
    min(canonical_id) AS winning_id,
    max(canonical_id) AS last_id
FROM usable_aliases
WHERE normal_form <> ''
GROUP BY ALL
HAVING id_count > 1
