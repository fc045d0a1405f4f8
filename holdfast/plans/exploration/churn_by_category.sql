SELECT variable, category, count(*) AS n, count(*) FILTER (churn = 'Yes') AS churned, 100 * churned / n AS churn_pct
FROM {{variable_cells}}
WHERE category IS NOT NULL AND churn IN ('Yes', 'No')
GROUP BY variable, category
