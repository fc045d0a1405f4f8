WITH points AS (
    SELECT *, max(tp) OVER model AS all_leavers, max(tp + fp) OVER model AS everyone
    FROM {{threshold_curves}}
    WINDOW model AS (PARTITION BY model_name)
)
SELECT
    model_name,
    decile::INT AS decile,
    threshold,
    tp + fp AS contacted,
    tp AS leavers,
    tp / nullif(all_leavers, 0) AS captured,
    captured * everyone / contacted AS lift
FROM points JOIN range(1, 11) AS deciles(decile) ON 10 * (tp + fp) >= decile * everyone
QUALIFY threshold = max(threshold) OVER (PARTITION BY model_name, decile)
