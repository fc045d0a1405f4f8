WITH cleaned AS {{cleaned_rows subscriber_months}}
SELECT * FROM {{feature_rows cleaned}}
