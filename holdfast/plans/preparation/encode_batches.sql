WITH batch AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {{monthly_features}}),
inputs AS (
    SELECT
        row_no, customer_id, batch_month, slot,
        (coalesce(number_value, (cell.category = slots.category)::INT, fill_value) - center) / spread AS x
    FROM {{feature_cells batch}} AS cell
    JOIN {{fit_preprocessing}} AS slots USING (feature)
)
SELECT
    customer_id,
    batch_month,
    max(x) FILTER (slot = 0) AS tenure_z,
    max(x) FILTER (slot = 1) AS monthly_charges_z,
    max(x) FILTER (slot = 2) AS total_charges_z,
    max(x) FILTER (slot = 3) AS addon_missing_count_z,
    max(x) FILTER (slot = 4) AS avg_monthly_charge_hist_z,
    coalesce(list(slot ORDER BY slot) FILTER (slot > 4 AND x = 1), []) AS active_slots
FROM inputs
GROUP BY row_no, customer_id, batch_month
