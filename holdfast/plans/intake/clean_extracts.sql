SELECT * EXCLUDE (line_no, well_formed) REPLACE (
    if(trunc(senior_citizen) = 1, 'Yes', 'No') AS senior_citizen,
    trunc(tenure)::INT AS tenure,
    coalesce(total_charges, 0) AS total_charges
)
FROM {{parse_extracts}}
WHERE file_id IN (SELECT file_id FROM {{gate_extracts}} WHERE status = 'APPROVED')
