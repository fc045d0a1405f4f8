WITH sizes AS (
    SELECT split, count(*) AS n, count(*) FILTER (churn = 'Yes') AS positives
    FROM {{stratified_split}}
    GROUP BY split
)
SELECT
    *,
    n / sum(n) OVER () AS share,
    positives / n AS prevalence,
    n / nullif(2 * positives, 0) AS weight_yes,
    n / nullif(2 * (n - positives), 0) AS weight_no,
    (n - positives) / nullif(positives, 0) AS positive_weight
FROM sizes
