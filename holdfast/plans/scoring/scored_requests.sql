WITH features AS {{request_features}}
SELECT * FROM {{scored_rows features}}
