SELECT *, 'kept' AS origin FROM stored_predictions
UNION ALL
SELECT * EXCLUDE (score_id), 'inserted'
FROM {{storable_scores}}
ANTI JOIN stored_predictions USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY score_id) = 1
