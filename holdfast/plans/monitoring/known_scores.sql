SELECT score.*, model_name, batch_month
FROM (SELECT DISTINCT * FROM score_history WHERE churn_prob BETWEEN 0 AND 1) AS score
JOIN scoring_runs USING (run_id)
