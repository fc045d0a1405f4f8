-- The trials with finite selection metrics. `merit` is 1 for the best of them all.
SELECT
    *,
    metrics.auc_pr AS auc_pr,
    metrics.recall_pos AS recall_pos,
    row_number() OVER (ORDER BY metrics.auc_pr DESC, metrics.recall_pos DESC, trial_id) AS merit
FROM experiment_runs
WHERE isfinite(metrics.auc_pr) AND isfinite(metrics.recall_pos)
