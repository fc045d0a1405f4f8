WITH train AS MATERIALIZED (SELECT * FROM {{split_features}} WHERE split = 'train'),
both_sides AS (
    SELECT *, batch_month AS period FROM {{monthly_features}} UNION ALL BY NAME SELECT * FROM train
),
predicted AS (SELECT * FROM {{prediction_drift}} WHERE model_name = 'logistic'),
checks (batch_month, check_group, check_name, metric, measure, status) AS (
    SELECT period, 'features', feature, metric, measure, status FROM {{feature_checks both_sides}}
    UNION ALL
    SELECT batch_month, 'predictions', 'churn_rate', 'abs_delta', rate_delta, rate_status FROM predicted
    UNION ALL
    SELECT batch_month, 'predictions', 'churn_prob', 'psi', psi, psi_status FROM predicted
    UNION ALL
    SELECT batch_month, 'target', 'target_prevalence', 'abs_delta', rate_delta, status
    FROM {{prevalence_drift train}}
    UNION ALL
    SELECT batch_month, 'performance', metric, 'drop_vs_reference', metric_drop, status
    FROM {{performance_drop}}
    WHERE model_name = 'logistic'
)
SELECT
    *,
    arg_max(status, list_position(['ok', 'warn', 'alert'], status)) OVER (PARTITION BY batch_month) AS overall_status
FROM checks
WHERE measure IS NOT NULL AND batch_month IN (SELECT batch_month FROM subscriber_months)
