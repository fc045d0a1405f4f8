WITH features AS {{monthly_features}}
SELECT
    feature,
    category,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT batch_month) AS months,
    min(batch_month) AS first_month,
    max(batch_month) AS last_month
FROM {{feature_cells features}}
ANTI JOIN (SELECT * FROM model_terms WHERE term_kind = 'indicator') USING (feature, category)
WHERE category IS NOT NULL
GROUP BY ALL
