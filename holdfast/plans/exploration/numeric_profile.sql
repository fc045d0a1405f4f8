WITH numbers AS (
    SELECT variable, x, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY variable) AS q
    FROM {{variable_cells}}
    WHERE x IS NOT NULL
)
SELECT
    variable,
    count(x) AS n,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x) AS min_value,
    min(q[1]) AS p25,
    min(q[2]) AS p50,
    min(q[3]) AS p75,
    max(x) AS max_value,
    count(*) FILTER (x < q[1] - 1.5 * (q[3] - q[1]) OR x > q[3] + 1.5 * (q[3] - q[1])) AS outliers
FROM (SELECT unnest(['tenure', 'monthly_charges', 'total_charges']) AS variable)
LEFT JOIN numbers USING (variable)
GROUP BY variable
