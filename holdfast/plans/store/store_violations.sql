WITH faults AS (
    SELECT
        customer_id,
        unnest([
            if(churn_class IN ('Yes', 'No'), NULL, 'class'),
            if(length(customer_id) <= 20, NULL, 'id'),
            if(count(*) OVER (PARTITION BY customer_id) = 1, NULL, 'key'),
            if(churn_prob BETWEEN 0 AND 1, NULL, 'prob'),
            if(source_sha256 IN (SELECT source_sha256 FROM scoring_runs), NULL, 'source'),
            if(threshold BETWEEN 0 AND 1, NULL, 'threshold')
        ]) AS reason
    FROM stored_predictions
)
SELECT customer_id, list_sort(list(DISTINCT reason)) AS reasons
FROM faults
WHERE reason IS NOT NULL
GROUP BY customer_id
