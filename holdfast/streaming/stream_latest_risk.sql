WITH customers AS (
    SELECT
        customer_id,
        max(predicted_at) AS latest_at,
        list(churn_prob ORDER BY predicted_at DESC, score_id DESC) AS probs
    FROM (SELECT DISTINCT * FROM score_history)
    WHERE customer_id IS NOT NULL AND churn_prob BETWEEN 0 AND 1
    GROUP BY customer_id
)
SELECT
    customer_id,
    len(probs) AS scores,
    list_max(probs) AS max_prob,
    probs[1] AS latest_prob,
    latest_at,
    probs[2] AS previous_prob,
    probs[1] >= 0.5 AND coalesce(probs[2], 0) < 0.5 AS newly_at_risk
FROM customers
