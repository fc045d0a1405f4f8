WITH newest AS (
    SELECT * EXCLUDE (score_id)
    FROM {{storable_scores}}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY predicted_at DESC, score_id DESC) = 1
),
changed AS (
    SELECT newest.*, if(stored.customer_id IS NULL, 'inserted', 'updated') AS origin
    FROM newest
    LEFT JOIN stored_predictions AS stored ON stored.customer_id = newest.customer_id
    WHERE stored.customer_id IS NULL OR newest.predicted_at > stored.predicted_at
)
SELECT * FROM changed
UNION ALL
SELECT *, 'kept' FROM stored_predictions ANTI JOIN changed USING (customer_id)
