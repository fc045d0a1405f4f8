SELECT * FROM {{known_scores}} JOIN {{monthly_labels}} USING (customer_id, batch_month)
