WITH figures AS (
    SELECT
        model_name,
        batch_month,
        unnest(['recall_pos', 'auc_pr']) AS metric,
        tp + fp + fn + tn AS scores,
        unnest([0.81, 0.67])::DOUBLE AS reference_value,
        unnest([recall_pos, auc_pr]) AS current_value
    FROM {{monthly_metrics}}
)
SELECT
    *,
    reference_value - current_value AS metric_drop,
    CASE
        WHEN metric_drop >= 0.10 THEN 'alert'
        WHEN metric_drop >= 0.05 THEN 'warn'
        WHEN metric_drop < 0.05 THEN 'ok'
    END AS status
FROM figures
