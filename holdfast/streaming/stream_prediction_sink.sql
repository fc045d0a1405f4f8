SELECT customer_id, request_id, churn_prob, churn_class, received_at AS predicted_at
FROM {{scored_requests}}
ANTI JOIN stored_predictions USING (customer_id)
WHERE length(customer_id) <= 20
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at, request_id) = 1
