WITH counted AS MATERIALIZED (
    SELECT *, date_trunc('week', sent_at)::DATE AS period
    FROM {{request_features}}
    WHERE received_at <= sent_at + INTERVAL 7 DAYS
),
both_sides AS (SELECT * FROM counted UNION ALL BY NAME SELECT * FROM {{build_features}})
SELECT period AS week_start, feature, metric, requests, measure, status
FROM {{feature_checks both_sides}}
JOIN (SELECT period, count(*) AS requests FROM counted GROUP BY period) USING (period)
