-- The usable customers among some rows, each with their split.
WITH usable AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM {{finite_rows input}})
    QUALIFY customer_id IS NOT NULL AND count(*) OVER (PARTITION BY customer_id) = 1
        AND churn IN ('Yes', 'No')
),
drawn AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY churn ORDER BY md5(customer_id || '|42'), customer_id) AS draw,
        count(*) OVER () AS n,
        count(*) FILTER (churn = 'Yes') OVER () AS yes
    FROM usable
),
quotas AS (
    SELECT
        *,
        (15 * n + 99) // 100 AS test_n,
        (2 * test_n * yes + n) // (2 * n) AS test_yes,
        (15 * (n - test_n) + 84) // 85 AS val_n,
        (2 * val_n * (yes - test_yes) + n - test_n) // nullif(2 * (n - test_n), 0) AS val_yes
    FROM drawn
)
SELECT
    * EXCLUDE (draw, n, yes, test_n, test_yes, val_n, val_yes),
    CASE
        WHEN draw <= if(churn = 'Yes', test_yes, test_n - test_yes) THEN 'test'
        WHEN draw <= if(churn = 'Yes', test_yes + val_yes, test_n + val_n - test_yes - val_yes)
            THEN 'validation'
        ELSE 'train'
    END AS split
FROM quotas
