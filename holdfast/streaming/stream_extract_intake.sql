WITH deliveries AS (
    SELECT
        file_id, sha256(csv_text) AS sha256, data_rows, status,
        first(file_id) OVER (PARTITION BY csv_text, status ORDER BY received_at, file_id) AS first_id
    FROM extract_files
    JOIN {{gate_extracts}} USING (file_id)
)
SELECT
    file_id,
    sha256,
    CASE WHEN status = 'REJECTED' THEN 'rejected' WHEN file_id = first_id THEN 'loaded' ELSE 'duplicate' END AS outcome,
    CASE WHEN outcome = 'duplicate' THEN first_id END AS duplicate_of,
    if(outcome = 'loaded', data_rows, 0) AS rows_loaded
FROM deliveries
