-- Per `feature` and `period`: the largest change of a category's share against the rows whose period is null.
WITH counts AS (
    SELECT feature, period, category, count(*) / sum(count(*)) OVER (PARTITION BY feature, period) AS share
    FROM {{input}}
    WHERE category IS NOT NULL
    GROUP BY feature, period, category
),
sizes AS (SELECT feature, period, count(category) AS n FROM {{input}} GROUP BY ALL),
changes AS (
    SELECT
        sizes.feature,
        sizes.period,
        max(abs(coalesce(now.share, 0) - coalesce(base.share, 0))) AS shift,
        count(*) FILTER (now.share IS NOT NULL AND base.share IS NULL) AS new_categories
    FROM sizes
    LEFT JOIN (SELECT DISTINCT feature, category FROM counts) AS known USING (feature)
    LEFT JOIN counts AS now USING (feature, period, category)
    LEFT JOIN (SELECT * EXCLUDE (period) FROM counts WHERE period IS NULL) AS base USING (feature, category)
    GROUP BY ALL
)
SELECT
    period,
    feature,
    coalesce(base.n, 0) AS reference_rows,
    now.n AS current_rows,
    CASE WHEN reference_rows > 0 AND current_rows > 0 THEN shift END AS max_shift,
    new_categories,
    CASE WHEN max_shift >= 0.10 THEN 'alert' WHEN max_shift >= 0.05 THEN 'warn' WHEN max_shift >= 0 THEN 'ok' END
        AS status
FROM sizes AS now
JOIN changes USING (feature, period)
LEFT JOIN (SELECT feature, n FROM sizes WHERE period IS NULL) AS base USING (feature)
