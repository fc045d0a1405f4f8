-- The metrics of rows with `churn_prob` and `positive`, per value of `grp`.
WITH ranked AS (
    SELECT
        grp, positive, churn_prob >= 0.5 AS flagged,
        avg(positive::INT) OVER (PARTITION BY grp ORDER BY churn_prob DESC) AS precision_here,
        rank() OVER (PARTITION BY grp ORDER BY churn_prob)
            + (count(*) OVER (PARTITION BY grp, churn_prob) - 1) / 2 AS mid_rank
    FROM {{input}}
)
SELECT
    grp,
    count(*) FILTER (flagged AND positive) AS tp,
    count(*) FILTER (flagged AND NOT positive) AS fp,
    count(*) FILTER (NOT flagged AND positive) AS fn,
    count(*) FILTER (NOT flagged AND NOT positive) AS tn,
    tp / greatest(tp + fn, 1) AS recall_pos,
    tp / greatest(tp + fp, 1) AS precision_pos,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_pos,
    (tp + tn) / count(*) AS accuracy,
    (avg(mid_rank) FILTER (positive) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS auc_roc,
    avg(precision_here) FILTER (positive) AS auc_pr
FROM ranked
GROUP BY grp
