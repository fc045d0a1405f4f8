WITH customers AS {{split_rows subscribers}},
cleaned AS {{cleaned_rows customers}}
SELECT * FROM {{feature_rows cleaned}}
