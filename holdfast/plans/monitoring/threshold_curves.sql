WITH points AS (
    SELECT DISTINCT
        model_name,
        churn_prob AS threshold,
        count(*) FILTER (positive) OVER from_top AS tp,
        count(*) FILTER (NOT positive) OVER from_top AS fp
    FROM {{labelled_scores}}
    WINDOW from_top AS (PARTITION BY model_name ORDER BY churn_prob DESC)
)
SELECT
    *,
    tp / (tp + fp) AS precision_pos,
    tp / greatest(max(tp) OVER (PARTITION BY model_name), 1) AS recall_pos,
    fp / greatest(max(fp) OVER (PARTITION BY model_name), 1) AS false_positive_rate
FROM points
