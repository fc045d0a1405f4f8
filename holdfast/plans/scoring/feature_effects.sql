-- Per feature row, numbered by `row_no`, and model feature: what the feature adds to the log-odds.
SELECT
    row_no, feature, number_value, cell.category,
    coalesce(
        sum(weight * (coalesce(number_value, (cell.category = terms.category)::INT, fill_value) - center) / spread
            ORDER BY term),
        0
    ) AS effect
FROM {{feature_cells input}} AS cell
LEFT JOIN model_terms AS terms USING (feature)
GROUP BY ALL
