SELECT
    file_id,
    coalesce(cells, []) AS header,
    (SELECT list(field_name ORDER BY ordinal) FROM field_specs) AS expected
FROM extract_files
LEFT JOIN (SELECT * FROM {{file_lines}} WHERE line_no = 0) USING (file_id)
