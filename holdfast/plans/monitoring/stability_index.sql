-- Per `series` and `period`: the stability index of `x` against the rows whose period is null.
WITH expected AS (SELECT series, 10 AS parts, x FROM {{input}} WHERE period IS NULL),
cuts AS {{quantile_edges expected}},
bins AS (
    SELECT series, period, x, len(edges) AS edge_count, len(list_filter(edges[2:-2], lambda edge: edge <= x)) AS bin
    FROM {{input}}
    LEFT JOIN cuts USING (series)
),
sides AS (
    SELECT series, period, edge_count, count(x) AS n, min(x) AS lowest, histogram(bin) FILTER (x IS NOT NULL) AS counts
    FROM bins
    GROUP BY ALL
),
shares AS (
    SELECT *, list_transform(range(10), lambda i: coalesce(counts[i], 0) / greatest(n, 1) + 0.000001) AS share
    FROM sides
)
SELECT
    now.period,
    series,
    coalesce(base.n, 0) AS reference_rows,
    now.n AS current_rows,
    CASE
        WHEN reference_rows = 0 OR current_rows = 0 THEN NULL
        WHEN base.edge_count = 1 THEN if(base.lowest = now.lowest, 0, 0.5)
        ELSE list_sum(list_transform(base.share, lambda r, i: (r - now.share[i]) * ln(r / now.share[i])))
    END AS psi,
    CASE WHEN psi >= 0.25 THEN 'alert' WHEN psi >= 0.10 THEN 'warn' WHEN psi < 0.10 THEN 'ok' END AS status
FROM (SELECT * FROM shares WHERE period IS NOT NULL) AS now
LEFT JOIN (SELECT * FROM shares WHERE period IS NULL) AS base USING (series)
