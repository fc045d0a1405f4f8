WITH choices AS (
    SELECT model_name, threshold, tp + fp AS contacted, tp AS leavers FROM {{threshold_curves}}
    UNION SELECT model_name, NULL, 0, 0 FROM {{labelled_scores}}
), valued AS (
    SELECT model_name, leaver_value, leaver_value * leavers - contacted AS profit, threshold, contacted, leavers
    FROM choices, unnest([2, 3, 5, 10, 20]) AS listed(leaver_value)
)
SELECT *, coalesce(arg_min(profit, threshold) FILTER (threshold >= 0.5) OVER campaign, 0) AS default_profit
FROM valued
WINDOW campaign AS (PARTITION BY model_name, leaver_value)
QUALIFY row_number() OVER (campaign ORDER BY profit DESC, contacted) = 1
