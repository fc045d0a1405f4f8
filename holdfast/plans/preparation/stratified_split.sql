SELECT customer_id, churn, split FROM {{split_rows subscribers}}
