WITH RECURSIVE options AS (
    SELECT *, dense_rank() OVER (PARTITION BY model_family ORDER BY param) AS depth
    FROM search_space
    WHERE search_kind = 'grid'
),
partial_grid (model_family, depth, settings) AS (
    SELECT DISTINCT model_family, 0::BIGINT, []::VARCHAR[] FROM options
    UNION ALL
    SELECT options.model_family, options.depth, list_append(settings, param || '="' || setting || '"')
    FROM partial_grid
    JOIN options ON options.model_family = partial_grid.model_family AND options.depth = partial_grid.depth + 1
),
grid AS (SELECT * FROM partial_grid QUALIFY depth = max(depth) OVER (PARTITION BY model_family)),
wanted AS (SELECT *, unnest((SELECT list(DISTINCT study_id) FROM experiment_runs)) AS study_id FROM grid)
SELECT
    study_id,
    model_family,
    replace(array_to_string(settings, ','), '"', '') AS params,
    count(trial_id) AS failed_attempts
FROM wanted
LEFT JOIN (SELECT * FROM experiment_runs JOIN {{trial_settings}} USING (trial_id))
    USING (study_id, model_family, settings)
GROUP BY study_id, model_family, settings
HAVING count(*) FILTER (isfinite(metrics.auc_pr) AND isfinite(metrics.recall_pos)) = 0
