WITH labelled AS (
    SELECT *, if(churn = 'Yes', 100, 0) AS pct FROM {{clean_subscribers}} WHERE churn IN ('Yes', 'No')
),
with_total AS (
    SELECT unnest(['tenure', 'monthly_charges']) AS subject, unnest([tenure, monthly_charges]) AS x, total_charges AS y
    FROM labelled
)
SELECT 'F1' AS finding, 'all' AS subject, count(*) AS n, avg(pct) AS measure FROM labelled
UNION ALL SELECT 'F2', 'new', count(*), avg(pct) FROM labelled WHERE tenure <= 3
UNION ALL SELECT 'F2', 'long', count(*), avg(pct) FROM labelled WHERE tenure >= 60
UNION ALL
SELECT finding, category, n, churn_pct
FROM {{churn_by_category}}
JOIN (VALUES
    ('F3', 'contract'), ('F4', 'payment_method'), ('F5', 'internet_service'), ('F7', 'senior_citizen')
) AS findings (finding, variable) USING (variable)
UNION ALL
SELECT 'F9', subject, count(x), CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
FROM (SELECT unnest(['tenure', 'monthly_charges']) AS subject)
LEFT JOIN (SELECT * FROM with_total WHERE x IS NOT NULL) USING (subject)
GROUP BY subject
