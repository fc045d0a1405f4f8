-- Cleaned rows with the derived features.
SELECT
    *,
    CASE
        WHEN tenure BETWEEN 0 AND 5 THEN '0-5'
        WHEN tenure BETWEEN 6 AND 11 THEN '6-11'
        WHEN tenure BETWEEN 12 AND 23 THEN '12-23'
        WHEN tenure BETWEEN 24 AND 35 THEN '24-35'
        WHEN tenure BETWEEN 36 AND 47 THEN '36-47'
        WHEN tenure BETWEEN 48 AND 59 THEN '48-59'
        WHEN tenure BETWEEN 60 AND 72 THEN '60-72'
    END AS tenure_bin,
    if(tenure <= 3, 'Yes', 'No') AS is_new_client,
    if(contract = 'Month-to-month', 'Yes', 'No') AS is_month_to_month,
    if(payment_method = 'Electronic check', 'Yes', 'No') AS is_electronic_check,
    if(internet_service = 'Fiber optic', 'Yes', 'No') AS is_fiber_optic,
    if(online_security = 'No', 1, 0) + if(online_backup = 'No', 1, 0)
        + if(device_protection = 'No', 1, 0) + if(tech_support = 'No', 1, 0) AS addon_missing_count,
    if(tenure > 0, total_charges / tenure, 0) AS avg_monthly_charge_hist
FROM {{input}}
