-- The scores that break no constraint, as rows of the store. Going through text rounds them half up.
SELECT
    customer_id,
    churn_prob::VARCHAR::DECIMAL(38, 30)::DECIMAL(8, 6) AS churn_prob,
    churn_class,
    model_name,
    coalesce(model_version, 'production') AS model_version,
    source_sha256,
    threshold::VARCHAR::DECIMAL(38, 30)::DECIMAL(4, 2) AS threshold,
    predicted_at,
    score_id
FROM score_history
JOIN scoring_runs USING (run_id)
ANTI JOIN {{prediction_rejects}} USING (score_id)
