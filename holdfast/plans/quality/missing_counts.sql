SELECT field_name, count(*) FILTER (is_blank) AS missing
FROM field_specs
LEFT JOIN {{subscriber_cells}} USING (field_name)
GROUP BY field_name
