SELECT
    record_path,
    result_idx,
    org_key,
    count(DISTINCT org_key) OVER (PARTITION BY model_key, benchmark_key) AS reporting_orgs,
    reporting_orgs > 1 AS is_multi_source,
    party = 'first_party' AND reporting_orgs = 1 AS first_party_only
FROM attributed_facts
WHERE group_id IS NOT NULL
UNION ALL
SELECT record_path, result_idx, org_key, NULL, NULL, NULL
FROM attributed_facts
WHERE group_id IS NULL
