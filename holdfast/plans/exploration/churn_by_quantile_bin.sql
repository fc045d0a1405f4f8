WITH numbers AS (
    SELECT variable AS series, 8 AS parts, x, churn, dense_rank() OVER (PARTITION BY variable ORDER BY x) AS value_no
    FROM {{variable_cells}}
    WHERE x IS NOT NULL AND churn IN ('Yes', 'No')
),
binned AS (
    SELECT
        *,
        max(value_no) OVER (PARTITION BY series) <= 8 AS few,
        greatest(len(list_filter(edges, lambda edge: edge < x)), 1) AS edge_no
    FROM numbers
    JOIN {{quantile_edges numbers}} USING (series)
)
SELECT
    series AS variable,
    (if(few, value_no, edge_no) - 1)::INT AS bin,
    if(few, x, edges[edge_no]) AS lo,
    if(few, x, edges[edge_no + 1]) AS hi,
    count(*) AS n,
    count(*) FILTER (churn = 'Yes') AS churned,
    100 * churned / n AS churn_pct
FROM binned
GROUP BY 1, 2, 3, 4
