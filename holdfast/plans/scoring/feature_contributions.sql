SELECT * EXCLUDE (number_value, category) FROM {{validation_contributions}}
