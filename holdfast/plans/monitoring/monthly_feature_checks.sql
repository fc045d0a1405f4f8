WITH both_sides AS (
    SELECT *, batch_month AS period FROM {{monthly_features}}
    UNION ALL BY NAME
    SELECT * FROM {{build_features}}
)
SELECT * FROM {{feature_checks both_sides}}
