-- Per `series`: the distinct quantiles of `x` that cut it into `parts` equal parts, extremes included.
WITH sorted AS (
    SELECT series, parts, list(x ORDER BY x) AS xs FROM {{input}} WHERE x IS NOT NULL GROUP BY ALL
),
positions AS (
    SELECT *, unnest(range(parts + 1)) * (len(xs) - 1) AS scaled FROM sorted
),
neighbours AS (
    SELECT
        series,
        scaled % parts / parts AS way,
        xs[scaled // parts + 1] AS a,
        xs[(scaled + parts - 1) // parts + 1] AS b
    FROM positions
)
SELECT series, list_sort(list(DISTINCT a + (b - a) * way)) AS edges FROM neighbours GROUP BY series
