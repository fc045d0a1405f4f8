WITH month_rows AS (
    SELECT batch_month AS batch, * EXCLUDE (batch_month, loaded_at) FROM {{finite_rows subscriber_months}}
)
SELECT
    batch AS batch_month,
    rule_id,
    count(*) AS row_count,
    sum(faults + (repeat_no > 1)::INT - (rule_id = 'R2' AND churn IS NULL)::INT)::BIGINT AS violations,
    violations = 0 AS passed
FROM {{rule_faults month_rows}}
GROUP BY batch, rule_id
