WITH answers AS MATERIALIZED (
    SELECT *, batch_month AS grp
    FROM (SELECT *, date_trunc('month', sent_at)::DATE AS batch_month FROM {{scored_requests}})
    JOIN {{monthly_labels}} USING (customer_id, batch_month)
),
kept AS (
    SELECT *
    FROM answers
    QUALIFY row_number() OVER (PARTITION BY grp, customer_id ORDER BY sent_at DESC, request_id DESC) = 1
)
SELECT grp AS batch_month, * EXCLUDE (grp)
FROM (SELECT grp, count(*) AS requests, count(DISTINCT customer_id) AS customers FROM answers GROUP BY grp)
JOIN {{group_metrics kept}} USING (grp)
