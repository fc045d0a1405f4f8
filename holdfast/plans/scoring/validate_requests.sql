WITH bodies AS MATERIALIZED {{request_bodies}},
members AS MATERIALIZED {{request_members}},
specs AS (SELECT * FROM field_specs WHERE field_kind <> 'target'),
expected AS (
    SELECT request_id, unnest((SELECT list(field_name) FROM specs)) AS field_name FROM bodies WHERE body IS NOT NULL
),
judged AS (
    SELECT
        request_id, field_name, x,
        CASE
            WHEN given IS NULL THEN 'missing'
            WHEN field_kind IN ('id', 'category') THEN CASE
                WHEN kind <> 'VARCHAR' THEN 'type'
                WHEN if(field_kind = 'id', given = '', NOT list_contains(allowed, given)) THEN 'domain'
            END
            WHEN x IS NULL OR field_kind = 'int' AND x <> floor(x) THEN 'type'
            WHEN x < min_value OR x > max_value THEN 'range'
        END AS error
    FROM expected
    JOIN specs USING (field_name)
    LEFT JOIN members USING (request_id, field_name)
)
SELECT request_id, field_name, error
FROM judged
WHERE error IS NOT NULL AND (
    field_name <> 'total_charges' OR error <> 'missing'
    OR request_id IN (SELECT request_id FROM judged WHERE field_name = 'tenure' AND error IS NULL AND x > 0)
)
UNION ALL SELECT request_id, field_name, 'unknown' FROM members ANTI JOIN specs USING (field_name)
UNION ALL SELECT request_id, 'body', 'malformed' FROM bodies WHERE body IS NULL
