WITH scores AS MATERIALIZED {{known_scores}},
probabilities AS (
    SELECT model_name AS series, batch_month AS period, churn_prob AS x FROM scores
    UNION ALL
    SELECT model_name, NULL, churn_prob
    FROM scores
    QUALIFY batch_month = min(batch_month) OVER (PARTITION BY model_name)
),
rates AS (
    SELECT model_name, batch_month, count(*) AS scores, count(*) FILTER (churn_class = 'Yes') / count(*) AS current_rate
    FROM scores
    GROUP BY ALL
)
SELECT
    model_name,
    batch_month,
    scores,
    arg_min(current_rate, batch_month) OVER (PARTITION BY model_name) AS reference_rate,
    current_rate,
    abs(current_rate - reference_rate) AS rate_delta,
    {{rate_status rate_delta}} AS rate_status,
    psi,
    status AS psi_status
FROM rates
JOIN {{stability_index probabilities}} ON series = model_name AND period = batch_month
