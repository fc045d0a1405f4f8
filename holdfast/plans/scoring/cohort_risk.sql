SELECT
    batch_month,
    contract,
    tenure_bin,
    count(*) AS row_count,
    avg(churn_prob) AS mean_prob,
    count(*) FILTER (churn_prob >= 0.5) AS flagged,
    count(*) FILTER (churn IN ('Yes', 'No')) AS labelled,
    avg(CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END) AS observed_rate
FROM {{scored_months}}
GROUP BY ALL
