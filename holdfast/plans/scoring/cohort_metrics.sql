WITH scored AS (SELECT * FROM {{scored_months}} WHERE churn IN ('Yes', 'No')),
members AS (
    SELECT struct_pack(feature, category) AS grp, churn_prob, churn = 'Yes' AS positive
    FROM {{feature_cells scored}}
    WHERE category IS NOT NULL
)
SELECT grp.feature, grp.category, tp + fp + fn + tn AS n, * EXCLUDE (grp) FROM {{group_metrics members}}
