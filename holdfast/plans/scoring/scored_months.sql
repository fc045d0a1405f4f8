WITH features AS {{monthly_features}}
SELECT * FROM {{scored_rows features}}
