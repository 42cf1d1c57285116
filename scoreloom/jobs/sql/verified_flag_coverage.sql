WITH flags AS (
    SELECT
        if(source_config = 'score-hub', 'aggregator', 'other') AS source_group,
        coalesce(lower(r.metric_config.additional_details['raw_verified']), '') AS flag
    FROM clean_facts
    JOIN reported_results USING (record_path, result_idx)
)
SELECT
    source_group,
    count(flag) AS fact_count,
    count(*) FILTER (flag = 'true') AS verified_true,
    count(*) FILTER (flag = 'false') AS verified_false,
    fact_count - verified_true - verified_false AS verified_missing
FROM (VALUES ('aggregator'), ('other')) AS both_groups (source_group)
LEFT JOIN flags USING (source_group)
GROUP BY source_group
