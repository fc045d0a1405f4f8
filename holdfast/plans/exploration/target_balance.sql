WITH counts AS (
    SELECT count(*) AS total, count(*) FILTER (churn = 'No') AS stayed, count(*) FILTER (churn = 'Yes') AS gone
    FROM subscribers
)
SELECT
    unnest(['No', 'Yes']) AS churn,
    unnest([stayed, gone]) AS n,
    100 * unnest([stayed, gone]) / nullif(total, 0) AS pct,
    total - stayed - gone AS unlabelled,
    stayed / nullif(gone, 0) AS no_to_yes
FROM counts
