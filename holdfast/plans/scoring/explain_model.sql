SELECT
    feature,
    avg(abs(contribution)) AS mean_abs,
    avg(contribution) AS mean_signed,
    coalesce(100 * mean_abs / nullif(round(sum(mean_abs) OVER (), 12), 0), 0) AS share_pct,
    (row_number() OVER (ORDER BY round(mean_abs, 12) DESC, feature))::INT AS rank,
    min(base_value) AS base_value
FROM {{validation_contributions}}
GROUP BY feature
