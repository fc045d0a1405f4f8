WITH promotions AS (
    SELECT
        study_id, version_no, turn,
        CASE WHEN isfinite(test_auc_pr) THEN test_auc_pr END AS auc_pr,
        CASE WHEN isfinite(test_recall) THEN test_recall END AS recall,
        bool_or(event_kind = 'archive') OVER (PARTITION BY study_id, version_no) AS archived
    FROM {{ordered_events}}
    QUALIFY event_kind = 'promote' AND version_no IS NOT NULL
)
SELECT
    now.study_id,
    now.version_no AS current_version,
    earlier.version_no AS previous_version,
    now.auc_pr - earlier.auc_pr AS auc_pr_gain,
    now.recall - earlier.recall AS recall_gain,
    CASE
        WHEN previous_version IS NULL THEN 'no_previous'
        WHEN auc_pr_gain IS NULL OR recall_gain IS NULL THEN 'undecided'
        WHEN auc_pr_gain > 0 OR auc_pr_gain = 0 AND recall_gain > 0 THEN 'keep'
        ELSE 'revert'
    END AS decision,
    if(decision = 'revert', previous_version, current_version) AS production_version
FROM (SELECT * FROM promotions QUALIFY turn = max(turn) OVER (PARTITION BY study_id)) AS now
LEFT JOIN promotions AS earlier
    ON earlier.study_id = now.study_id AND earlier.version_no <> now.version_no AND NOT earlier.archived
QUALIFY row_number() OVER (PARTITION BY now.study_id ORDER BY earlier.turn DESC) = 1
