SELECT
    field_name,
    count(*) FILTER (is_blank) AS missing,
    count(*) FILTER (x IS NULL AND NOT is_blank) AS unparsable,
    count(*) FILTER (x < spec.min_value) AS below_min,
    count(*) FILTER (x > spec.max_value) AS above_max,
    unparsable + below_min + above_max = 0 AND (missing = 0 OR spec.may_be_missing) AS passed
FROM field_specs AS spec
LEFT JOIN {{subscriber_cells}} USING (field_name)
WHERE spec.field_kind IN ('int', 'float')
GROUP BY field_name, spec.may_be_missing
