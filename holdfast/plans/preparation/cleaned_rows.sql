-- Raw subscriber rows with clean types.
SELECT * REPLACE (
    CASE senior_citizen WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS senior_citizen,
    CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS monthly_charges,
    coalesce({{number_in_text total_charges}}, 0) AS total_charges
)
FROM {{input}}
