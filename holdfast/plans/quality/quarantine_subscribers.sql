WITH extract_rows AS (SELECT 0 AS batch, * FROM {{finite_rows subscribers}})
SELECT customer_id, list(rule_id ORDER BY rule_id) AS failed_rules
FROM {{rule_faults extract_rows}}
WHERE faults > 0 OR repeats > 1
GROUP BY row_no, customer_id
