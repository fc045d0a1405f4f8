WITH cleaned AS MATERIALIZED (SELECT * EXCLUDE (file_id) FROM {{clean_extracts}}),
sizes AS (
    SELECT
        (SELECT count(*) FROM extract_files) AS files,
        (SELECT count(*) FROM cleaned) AS all_rows,
        count(*) AS customers,
        count(*) FILTER (split = 'validation') AS validation
    FROM {{split_rows cleaned}}
)
SELECT
    unnest(['clean', 'features', 'split', 'explain', 'predict']) AS stage,
    unnest([1, 2, 3, 4, 5]) AS stage_no,
    unnest([1, 1, 2, 2, 2]) AS call_no,
    unnest([files, all_rows, all_rows, validation, all_rows]) AS rows_in,
    unnest([all_rows, all_rows, customers, if(validation > 0, 26, 0), all_rows]) AS rows_out
FROM sizes
