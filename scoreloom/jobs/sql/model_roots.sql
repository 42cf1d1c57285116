WITH RECURSIVE links AS (
    SELECT
        id,
        root_model_id,
        [
            parent ->> 'id'
            FOR parent IN json_extract(try_cast(parents AS JSON), '$[*]')
            IF (parent ->> 'relationship') = 'variant'
        ][1] AS variant_parent
    FROM canonical_models
),
walks AS (
    SELECT id AS model_id, variant_parent AS own_parent, [id] AS path
    FROM links
    UNION ALL
    SELECT model_id, own_parent, list_append(path, onward)
    FROM (
        SELECT
            walks.*,
            [
                target FOR target IN [root_model_id, variant_parent]
                IF target <> '' AND NOT list_contains(path, target)
            ][1] AS onward
        FROM walks
        JOIN links ON links.id = path[-1]
    )
    WHERE onward IS NOT NULL
)
SELECT
    model_id,
    own_parent AS variant_parent,
    arg_max(path[-1], len(path)) AS root_id,
    CAST(max(len(path)) - 1 AS INTEGER) AS hops
FROM walks
GROUP BY ALL
