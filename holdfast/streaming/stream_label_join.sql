SELECT
    model_name,
    batch_month,
    count(*) FILTER (churn_prob >= 0.5 AND positive) AS tp,
    count(*) FILTER (churn_prob >= 0.5 AND NOT positive) AS fp,
    count(*) FILTER (churn_prob < 0.5 AND positive) AS fn,
    count(*) FILTER (churn_prob < 0.5 AND NOT positive) AS tn,
    count(*) FILTER (positive IS NULL) AS waiting,
    tp / greatest(tp + fn, 1) AS recall_pos
FROM {{known_scores}}
LEFT JOIN {{monthly_labels}} USING (customer_id, batch_month)
GROUP BY model_name, batch_month
