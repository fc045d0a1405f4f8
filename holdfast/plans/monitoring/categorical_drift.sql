SELECT period AS batch_month, feature, reference_rows, current_rows, measure AS max_shift, new_categories, status
FROM {{monthly_feature_checks}}
WHERE metric <> 'psi'
