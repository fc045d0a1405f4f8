WITH grouped AS (SELECT model_name AS grp, * FROM {{labelled_scores}})
SELECT grp AS model_name, * EXCLUDE (grp) FROM {{group_metrics grouped}}
