WITH lines AS MATERIALIZED {{text_rows}},
file_rows AS (SELECT file_id AS batch, * EXCLUDE (file_id, line_no, well_formed) FROM lines),
broken AS (
    SELECT batch AS file_id, list_sort(list(DISTINCT rule_id)) AS rules
    FROM {{rule_faults file_rows}}
    WHERE faults > 0 OR repeats > 1
    GROUP BY batch
),
judged AS (
    SELECT
        file_id,
        status = 'ok' AS checksum_ok,
        data_rows,
        CASE
            WHEN header <> expected OR file_id IN (SELECT file_id FROM lines WHERE NOT well_formed) THEN ['R1']
            ELSE coalesce(rules, [])
        END AS failed_rules
    FROM {{verify_extracts}}
    JOIN {{file_headers}} USING (file_id)
    LEFT JOIN broken USING (file_id)
)
SELECT *, if(checksum_ok AND len(failed_rules) = 0, 'APPROVED', 'REJECTED') AS status FROM judged
