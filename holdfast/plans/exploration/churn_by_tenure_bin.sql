SELECT
    tenure_bin,
    list_position(['0-5', '6-11', '12-23', '24-35', '36-47', '48-59', '60-72'], tenure_bin) - 1 AS bin,
    count(*) AS n,
    count(*) FILTER (churn = 'Yes') AS churned,
    100 * churned / n AS churn_pct
FROM {{build_features}}
WHERE tenure_bin IS NOT NULL AND churn IN ('Yes', 'No')
GROUP BY tenure_bin
