WITH numbers AS (
    SELECT *, CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS gone FROM {{clean_subscribers}}
),
pairs AS (
    SELECT
        unnest(range(6)) AS pair,
        unnest([tenure, tenure, tenure, monthly_charges, monthly_charges, total_charges]) AS a,
        unnest([monthly_charges, total_charges, gone, total_charges, gone, gone]) AS b
    FROM numbers
)
SELECT
    variable_a,
    variable_b,
    count(a) AS n,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r
FROM (VALUES
    (0, 'tenure', 'monthly_charges'), (1, 'tenure', 'total_charges'), (2, 'tenure', 'churn'),
    (3, 'monthly_charges', 'total_charges'), (4, 'monthly_charges', 'churn'), (5, 'total_charges', 'churn')
) AS names (pair, variable_a, variable_b)
LEFT JOIN (SELECT * FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL) USING (pair)
GROUP BY ALL
