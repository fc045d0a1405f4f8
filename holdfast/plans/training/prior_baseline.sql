WITH customers AS MATERIALIZED {{stratified_split}},
train AS (
    SELECT count(*) AS train_rows, avg((churn = 'Yes')::INT) AS prevalence FROM customers WHERE split = 'train'
),
scored AS (
    SELECT (SELECT train FROM train) AS grp, (SELECT prevalence FROM train) AS churn_prob, churn = 'Yes' AS positive
    FROM customers
    WHERE split = 'validation'
)
SELECT grp.train_rows, tp + fp + fn + tn AS validation_rows, grp.prevalence, * EXCLUDE (grp)
FROM {{group_metrics scored}}
WHERE grp.train_rows > 0
