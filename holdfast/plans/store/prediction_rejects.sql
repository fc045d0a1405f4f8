SELECT DISTINCT
    score_id,
    score.run_id,
    customer_id,
    list_filter([
        if(churn_class IN ('Yes', 'No'), NULL, 'class'),
        if(length(customer_id) <= 20, NULL, 'id'),
        if(churn_prob BETWEEN 0 AND 1, NULL, 'prob'),
        if(run.run_id IS NOT NULL, NULL, 'run'),
        if(run.run_id IS NULL OR source_sha256 IS NOT NULL, NULL, 'source'),
        if(run.run_id IS NULL OR threshold BETWEEN 0 AND 1, NULL, 'threshold')
    ], lambda reason: reason IS NOT NULL) AS reasons
FROM score_history AS score
LEFT JOIN scoring_runs AS run ON run.run_id = score.run_id
WHERE len(reasons) > 0
