WITH grouped AS (SELECT struct_pack(model_name, batch_month) AS grp, * FROM {{labelled_scores}})
SELECT grp.model_name, grp.batch_month, * EXCLUDE (grp) FROM {{group_metrics grouped}}
