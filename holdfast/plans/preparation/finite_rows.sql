-- Subscriber rows in which NaN and infinite charges equal null ones.
SELECT * REPLACE (CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS monthly_charges)
FROM {{input}}
