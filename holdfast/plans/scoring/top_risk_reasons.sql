WITH scored AS MATERIALIZED {{scored_months}},
riskiest AS (
    SELECT *
    FROM scored
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_month, customer_id ORDER BY log_odds DESC) = 1
),
leaders AS (
    SELECT *, (row_number() OVER (PARTITION BY batch_month ORDER BY log_odds DESC, customer_id))::INT AS rank
    FROM riskiest
    QUALIFY rank <= 100
),
contributions AS (
    SELECT row_no, feature, effect - avg(effect) OVER (PARTITION BY batch_month, feature) AS contribution
    FROM scored
    JOIN {{feature_effects scored}} USING (row_no)
)
SELECT
    batch_month, customer_id, rank, churn_prob,
    list(feature ORDER BY round(contribution, 12) DESC, feature)[:3] AS reasons
FROM leaders
JOIN contributions USING (row_no)
GROUP BY ALL
