WITH latest AS (
    SELECT *
    FROM {{labelled_scores}}
    QUALIFY score_id = max(score_id) OVER (PARTITION BY model_name, batch_month, customer_id)
),
challenger_side AS (
    SELECT
        struct_pack(challenger := trial.model_name, batch_month) AS grp,
        trial.positive, trial.churn_prob, live.churn_prob AS live_prob
    FROM latest AS trial
    JOIN latest AS live USING (batch_month, customer_id)
    WHERE live.model_name = 'logistic' AND trial.model_name <> 'logistic'
),
champion_side AS (SELECT grp, positive, live_prob AS churn_prob FROM challenger_side),
overlap AS (
    SELECT grp, count(*) AS customers, count(*) FILTER ((churn_prob >= 0.5) <> (live_prob >= 0.5)) AS disagreements
    FROM challenger_side
    GROUP BY grp
)
SELECT
    overlap.grp.challenger,
    overlap.grp.batch_month,
    customers,
    disagreements,
    live.auc_pr AS champion_auc_pr,
    trial.auc_pr AS challenger_auc_pr,
    live.recall_pos AS champion_recall,
    trial.recall_pos AS challenger_recall,
    coalesce(
        if(abs(trial.auc_pr - live.auc_pr) <= 1e-9, trial.recall_pos > live.recall_pos, trial.auc_pr > live.auc_pr),
        false
    ) AS challenger_wins
FROM overlap
JOIN {{group_metrics champion_side}} AS live USING (grp)
JOIN {{group_metrics challenger_side}} AS trial USING (grp)
