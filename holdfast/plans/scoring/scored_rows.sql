-- Feature rows with a `row_no`, and their log-odds, probability and class.
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {{input}}),
totals AS (
    SELECT
        row_no,
        sum(effect ORDER BY feature)
            + (SELECT weight * (1 - center) / spread FROM model_terms WHERE term_kind = 'intercept') AS log_odds
    FROM {{feature_effects numbered}}
    GROUP BY row_no
)
SELECT *, 1 / (1 + exp(least(-log_odds, 709))) AS churn_prob, if(churn_prob >= 0.5, 'Yes', 'No') AS churn_class
FROM numbered
JOIN totals USING (row_no)
