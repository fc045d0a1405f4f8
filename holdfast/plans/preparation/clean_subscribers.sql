SELECT * FROM {{cleaned_rows subscribers}}
