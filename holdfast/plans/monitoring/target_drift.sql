SELECT * FROM {{prevalence_drift subscribers}}
