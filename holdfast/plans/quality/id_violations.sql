SELECT
    customer_id,
    {{id_is_well_formed customer_id}} AS well_formed,
    count(*) AS row_count,
    count(DISTINCT whole_row) AS distinct_rows,
    distinct_rows > 1 AS conflicting
FROM {{finite_rows subscribers}} AS whole_row
GROUP BY customer_id
HAVING row_count > 1 OR NOT well_formed
