WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {{finite_rows subscribers}}),
patterns AS (
    SELECT tenure, churn, coalesce(string_agg(field_name, ',' ORDER BY ordinal) FILTER (is_blank), '') AS pattern
    FROM {{raw_cells numbered}}
    GROUP BY row_no, tenure, churn
)
SELECT
    pattern,
    count(*) AS row_count,
    count(*) FILTER (tenure = 0) AS zero_tenure,
    count(*) FILTER (churn IN ('Yes', 'No')) AS labelled,
    count(*) FILTER (churn = 'Yes') AS churned,
    100 * churned / nullif(labelled, 0) AS churn_pct
FROM patterns
GROUP BY pattern
