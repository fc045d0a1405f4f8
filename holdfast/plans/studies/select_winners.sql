WITH winners AS (
    SELECT study_id, trial_id, model_family, auc_pr, recall_pos
    FROM {{usable_trials}}
    WHERE trial_kind = 'default'
    QUALIFY merit = min(merit) OVER (PARTITION BY study_id)
),
events AS (
    SELECT *, bool_or(event_kind = 'archive') OVER (PARTITION BY study_id, version_no) AS archived
    FROM registry_events
    WHERE version_no IS NOT NULL
),
families AS (
    SELECT study_id, model_family, max(version_no) FILTER (NOT archived) AS version_no, count(*) AS versions
    FROM events
    WHERE event_kind = 'register'
    GROUP BY ALL
)
SELECT
    winners.*,
    version_no,
    CASE WHEN version_no IS NOT NULL THEN 'promoted' WHEN versions > 0 THEN 'all_archived' ELSE 'unregistered' END
        AS outcome
FROM winners
LEFT JOIN families USING (study_id, model_family)
