-- Cleaned subscribers, each repeated for every variable that isn't derived.
WITH features AS {{build_features}}
SELECT feature AS variable, is_numeric, number_value AS x, category, churn
FROM {{feature_cells features}}
WHERE feature IN (SELECT field_name FROM field_specs)
