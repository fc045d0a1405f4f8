WITH usable AS {{usable_trials}},
scoped AS (
    SELECT *, 'study' AS scope, NULL AS of_family, NULL AS of_param FROM usable
    UNION ALL SELECT *, 'family', model_family, NULL FROM usable
    UNION ALL
    SELECT *, 'param', model_family, swept_param FROM usable WHERE trial_kind = 'univariate' AND swept_param IS NOT NULL
),
defaults AS (
    SELECT study_id, model_family, max(auc_pr) AS default_auc_pr FROM usable WHERE trial_kind = 'default' GROUP BY ALL
)
SELECT
    study_id, scope, model_family, of_param AS swept_param, count(*) OVER rivals AS trials,
    trial_id, auc_pr, recall_pos, auc_pr - default_auc_pr AS gain
FROM scoped
LEFT JOIN defaults USING (study_id, model_family)
WINDOW rivals AS (PARTITION BY study_id, scope, of_family, of_param)
QUALIFY merit = min(merit) OVER rivals
