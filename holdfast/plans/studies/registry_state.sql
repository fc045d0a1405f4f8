WITH events AS (
    SELECT *, max(turn) FILTER (event_kind = 'promote') OVER (PARTITION BY study_id) AS last_promotion
    FROM {{ordered_events}}
    WHERE version_no IS NOT NULL
)
SELECT
    study_id,
    version_no,
    arg_min(model_family, turn) FILTER (event_kind = 'register') AS model_family,
    arg_min(trial_id, turn) FILTER (event_kind = 'register') AS trial_id,
    min(event_at) FILTER (event_kind = 'register') AS registered_at,
    count(*) FILTER (event_kind = 'promote') AS promotions,
    max(event_at) FILTER (event_kind = 'promote') AS last_promoted_at,
    bool_or(event_kind = 'archive') AS archived,
    coalesce(bool_or(turn = last_promotion), false) AS in_production
FROM events
GROUP BY study_id, version_no
HAVING registered_at IS NOT NULL
