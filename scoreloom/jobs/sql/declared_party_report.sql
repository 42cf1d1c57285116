SELECT
    source_config,
    coalesce(nullif(source_metadata.evaluator_relationship, 'other'), 'unspecified')
        AS declared_type,
    party,
    count(*) AS fact_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_config) AS share,
    declared_type <> party AS overridden
FROM clean_facts
JOIN eval_records USING (record_path)
GROUP BY source_config, declared_type, party
