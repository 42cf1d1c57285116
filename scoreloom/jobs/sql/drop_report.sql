SELECT
    source_config,
    count(DISTINCT record_path) AS records,
    count(fate) AS results,
    count(*) FILTER (fate = 'no_score') AS dropped_no_score,
    count(*) FILTER (fate = 'sentinel') AS dropped_sentinel,
    count(*) FILTER (fate = 'duplicate') AS dropped_duplicate,
    count(*) FILTER (fate = 'kept') AS kept
FROM eval_records
LEFT JOIN judged_results USING (record_path, source_config)
GROUP BY source_config
