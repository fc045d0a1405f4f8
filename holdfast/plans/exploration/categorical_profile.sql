SELECT variable, category, count(*) AS n, 100 * count(*) / (SELECT count(*) FROM subscribers) AS pct
FROM {{variable_cells}}
WHERE NOT is_numeric
GROUP BY variable, category
