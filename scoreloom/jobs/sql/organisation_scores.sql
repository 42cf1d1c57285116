WITH organisations AS (
    SELECT
        group_id,
        org_key,
        arg_min(org_name, record_path) AS org_name,
        count(*) AS n,
        list(
            struct_pack(score, record_path, result_idx)
            ORDER BY score, evaluation_id, record_path, result_idx
        ) AS runs
    FROM attributed_facts
    WHERE group_id IS NOT NULL AND org_key IS NOT NULL
    GROUP BY group_id, org_key
)
SELECT
    group_id,
    org_key,
    org_name,
    n AS fact_count,
    (runs[(n + 1) // 2].score + runs[n // 2 + 1].score) / 2 AS median_score,
    runs[(n + 1) // 2].record_path AS record_path,
    runs[(n + 1) // 2].result_idx AS result_idx
FROM organisations
QUALIFY count(*) OVER (PARTITION BY group_id) > 1
