WITH fields AS (
    SELECT field_name FROM field_specs WHERE ordinal IN (8, 10, 11, 12, 13, 14, 15, 20)
),
sides AS (
    SELECT
        field_name,
        coalesce(CASE field_name
            WHEN 'total_charges' THEN is_blank
            WHEN 'multiple_lines' THEN cell = 'No phone service'
            ELSE cell = 'No internet service'
        END, false) AS mark,
        coalesce(CASE field_name
            WHEN 'total_charges' THEN tenure = 0
            WHEN 'multiple_lines' THEN phone_service = 'No'
            ELSE internet_service = 'No'
        END, false) AS cause
    FROM {{subscriber_cells}}
)
SELECT
    field_name,
    count(*) FILTER (mark AND cause) AS explained,
    count(*) FILTER (mark AND NOT cause) AS mark_only,
    count(*) FILTER (cause AND NOT mark) AS cause_only
FROM fields
LEFT JOIN sides USING (field_name)
GROUP BY field_name
