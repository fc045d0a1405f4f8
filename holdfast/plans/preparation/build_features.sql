WITH cleaned AS {{cleaned_rows subscribers}}
SELECT * FROM {{feature_rows cleaned}}
