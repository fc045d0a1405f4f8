-- Each month's churn rate against that of the reference rows.
WITH rates AS (
    SELECT
        batch_month,
        count(*) AS labelled,
        (SELECT avg((churn = 'Yes')::INT) FROM {{input}} WHERE churn IN ('Yes', 'No')) AS reference_rate,
        avg((churn = 'Yes')::INT) AS current_rate
    FROM subscriber_months
    WHERE churn IN ('Yes', 'No')
    GROUP BY batch_month
)
SELECT *, abs(current_rate - reference_rate) AS rate_delta, {{rate_status rate_delta}} AS status FROM rates
