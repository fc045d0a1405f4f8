WITH features AS {{build_features}}
SELECT customer_id, churn_prob, churn_class FROM {{scored_rows features}}
