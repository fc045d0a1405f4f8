WITH extract_rows AS (SELECT 0 AS batch, * FROM {{finite_rows subscribers}}),
counted AS (
    SELECT rule_id, faults + (repeat_no > 1)::INT AS n FROM {{rule_faults extract_rows}}
    UNION ALL
    SELECT unnest(['R2', 'R3', 'R4', 'R5', 'R6', 'R7']), 0
    UNION ALL
    SELECT 'R1', (list(column_name) <> (SELECT list(field_name ORDER BY ordinal) FROM field_specs))::INT
    FROM (DESCRIBE subscribers)
)
SELECT
    rule_id,
    sum(n)::BIGINT AS violations,
    sum(n) = 0 AS passed,
    if(sum(sum(n)) OVER () = 0, 'APPROVED', 'REJECTED') AS status
FROM counted
GROUP BY rule_id
