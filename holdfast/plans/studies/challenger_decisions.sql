WITH usable AS {{usable_trials}},
attempts AS MATERIALIZED (SELECT * FROM experiment_runs JOIN {{trial_settings}} USING (trial_id)),
promoted AS (
    SELECT study_id, arg_max(trial_id, turn) AS trial_id
    FROM {{ordered_events}}
    WHERE event_kind = 'promote'
    GROUP BY study_id
),
contests AS (
    SELECT
        promoted.study_id,
        champion.trial_id AS champion_trial_id,
        rival.trial_id AS challenger_trial_id,
        rival.auc_pr - champion.auc_pr AS auc_pr_gain,
        rival.recall_pos - champion.recall_pos AS recall_gain
    FROM promoted
    JOIN usable AS champion ON champion.trial_id = promoted.trial_id
    JOIN usable AS rival ON rival.study_id = promoted.study_id AND rival.trial_id <> champion.trial_id
        AND rival.validation_sha256 = champion.validation_sha256
    QUALIFY rival.merit = min(rival.merit) OVER (PARTITION BY promoted.study_id)
),
turned_down AS (
    SELECT DISTINCT event.study_id, same.trial_id AS challenger_trial_id, true AS skipped
    FROM attempts AS discarded
    JOIN attempts AS same USING (model_family, settings, train_sha256, validation_sha256)
    JOIN registry_events AS event ON event.trial_id = discarded.trial_id AND event_kind = 'discard'
)
SELECT
    contests.*,
    CASE
        WHEN skipped THEN 'skip'
        WHEN auc_pr_gain > 0 OR auc_pr_gain = 0 AND recall_gain > 0 THEN 'adopt'
        ELSE 'discard'
    END AS decision
FROM contests
LEFT JOIN turned_down USING (study_id, challenger_trial_id)
