WITH draws AS (
    SELECT *, ('0x' || md5(customer_id || '|42')[:8])::BIGINT / 4294967296 AS u
    FROM subscriber_months
    WHERE customer_id IS NOT NULL
)
SELECT
    customer_id,
    CASE WHEN u < 0.15 THEN 'test' WHEN u < 0.30 THEN 'validation' ELSE 'train' END AS split,
    count(*) AS row_count,
    count(*) FILTER (churn = 'Yes') AS churned_rows
FROM draws
GROUP BY ALL
