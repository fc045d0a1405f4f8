WITH cells AS (SELECT *, if(is_numeric, (x + 0)::VARCHAR, cell) AS found FROM {{subscriber_cells}})
SELECT
    field_name,
    spec.field_kind,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'float' ELSE 'text' END AS stored_kind,
    count(is_numeric) - count(found) AS missing,
    count(*) FILTER (found IS NULL AND cell IS NOT NULL) AS unparsable,
    count(DISTINCT found) AS distinct_values,
    min(x) AS observed_min,
    max(x) AS observed_max,
    coalesce(list_sort(list(DISTINCT cell) FILTER (has_domain AND cell IS NOT NULL)), []) AS observed,
    count(found) = CASE spec.field_kind
        WHEN 'id' THEN count(DISTINCT cell) FILTER ({{id_is_well_formed cell}})
        ELSE count(*) FILTER (in_domain OR in_bounds)
    END AS complies
FROM field_specs AS spec
JOIN (DESCRIBE subscribers) ON column_name = field_name
LEFT JOIN cells USING (field_name)
GROUP BY field_name, spec.field_kind, column_type
