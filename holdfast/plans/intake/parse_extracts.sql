SELECT * REPLACE (
    {{number_in_text senior_citizen}} AS senior_citizen,
    {{number_in_text tenure}} AS tenure,
    {{number_in_text monthly_charges}} AS monthly_charges,
    {{number_in_text total_charges}} AS total_charges
)
FROM {{text_rows}}
