-- The non-empty lines of the delivered files, the header as line 0. `cells` is null if quoting is broken.
WITH files AS (
    SELECT file_id, list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda line: line <> '') AS lines
    FROM extract_files
),
numbered AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line FROM files
)
SELECT
    *,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)*') THEN list_transform(
        regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"]*),', 1),
        lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
    ) END AS cells
FROM numbered
