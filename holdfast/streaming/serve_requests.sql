SELECT request_id, 'ok' AS status, 0 AS error_count, customer_id, churn_prob, churn_class FROM {{scored_requests}}
UNION ALL
SELECT request_id, 'invalid_request', count(*)::INT, NULL, NULL, NULL FROM {{validate_requests}} GROUP BY request_id
