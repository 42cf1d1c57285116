-- The facts with the organisation that reports each.
SELECT
    *,
    trim(regexp_replace(org_raw, '[[:space:]]+', ' ', 'g'), ' ') AS org_name,
    nullif(lower(org_name), '') AS org_key
FROM judged_results
JOIN raw_entity_names USING (record_path, result_idx)
WHERE fate = 'kept'
