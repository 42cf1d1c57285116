-- One row per result, with its record's fields and the result itself as r.
SELECT
    * EXCLUDE (evaluation_results),
    CAST(generate_subscripts(evaluation_results, 1) - 1 AS INTEGER) AS result_idx,
    unnest(evaluation_results) AS r
FROM eval_records
