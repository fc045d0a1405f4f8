WITH shapes AS (
    SELECT
        file_id,
        max(line_no) AS data_rows,
        len(string_split(regexp_replace(arg_min(line, line_no), '"[^"]*"', '', 'g'), ',')) AS column_count
    FROM {{file_lines}}
    GROUP BY file_id
)
SELECT
    file_id,
    sha256(csv_text) AS sha256,
    strlen(csv_text) AS size_bytes,
    coalesce(data_rows, 0) AS data_rows,
    coalesce(column_count, 0)::INT AS column_count,
    CASE
        WHEN declared_sha256 IS NULL THEN 'undeclared'
        WHEN lower(declared_sha256) = sha256(csv_text) THEN 'ok'
        ELSE 'mismatch'
    END AS status
FROM extract_files
LEFT JOIN shapes USING (file_id)
