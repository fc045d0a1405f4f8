SELECT customer_id, batch_month, bool_or(churn = 'Yes') AS positive
FROM subscriber_months
WHERE churn IN ('Yes', 'No')
GROUP BY ALL
