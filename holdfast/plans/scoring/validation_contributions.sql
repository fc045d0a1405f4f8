WITH customers AS (SELECT * FROM {{split_features}} WHERE split = 'validation'),
scored AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY md5(customer_id || '|42'), customer_id) <= 500 AS in_background
    FROM {{scored_rows customers}}
)
SELECT
    customer_id, feature, number_value, category,
    effect - avg(effect) FILTER (in_background) OVER (PARTITION BY feature) AS contribution,
    avg(log_odds) FILTER (in_background) OVER (PARTITION BY feature) AS base_value,
    log_odds
FROM scored
JOIN {{feature_effects scored}} USING (row_no)
