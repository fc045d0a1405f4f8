WITH numbers AS (SELECT * FROM {{variable_cells}} WHERE x IS NOT NULL AND churn IN ('Yes', 'No')),
ranges AS (
    SELECT variable, churn, min(x) - if(min(x) = max(x), 0.5, 0) AS a, max(x) + if(min(x) = max(x), 0.5, 0) AS b
    FROM numbers
    GROUP BY ALL
),
counts AS (
    SELECT variable, churn, least(floor(((x - a) * 40) / (b - a)), 39) AS bin, count(*) AS n
    FROM numbers
    JOIN ranges USING (variable, churn)
    GROUP BY ALL
)
SELECT
    variable, churn, bins.bin::INT AS bin,
    a + bins.bin * (b - a) / 40 AS lo,
    a + (bins.bin + 1) * (b - a) / 40 AS hi,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(40)) AS bin FROM ranges) AS bins
LEFT JOIN counts USING (variable, churn, bin)
