-- Per raw row and rule: the faults within the row, and which of how many repeats in its `batch` it is.
WITH numbered AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER () AS row_no,
        row_number() OVER same_id AS id_no,
        count(*) OVER same_id AS ids,
        row_number() OVER same_row AS copy_no,
        count(*) OVER same_row AS copies
    FROM {{input}} AS whole_row
    WINDOW same_id AS (PARTITION BY batch, customer_id), same_row AS (PARTITION BY whole_row)
),
per_row AS (
    SELECT
        batch, row_no, customer_id, churn, id_no, ids, copy_no, copies,
        count(*) FILTER (has_domain AND NOT in_domain) AS r2,
        count(*) FILTER (is_numeric AND NOT in_bounds AND NOT (may_be_missing AND is_blank)) AS r3,
        count(*) FILTER (field_kind = 'id' AND NOT {{id_is_well_formed cell}}) AS r4,
        count(*) FILTER (
            ordinal = 8
                AND (cell IS DISTINCT FROM 'No phone service') <> (phone_service IS DISTINCT FROM 'No')
            OR ordinal BETWEEN 10 AND 15
                AND (cell IS DISTINCT FROM 'No internet service') <> (internet_service IS DISTINCT FROM 'No')
        ) AS r6,
        count(*) FILTER (field_name = 'total_charges' AND is_blank)
            * count(*) FILTER (field_name = 'tenure' AND x IS DISTINCT FROM 0) AS r7
    FROM {{raw_cells numbered}}
    GROUP BY ALL
)
SELECT
    batch, row_no, customer_id, churn,
    unnest(['R2', 'R3', 'R4', 'R5', 'R6', 'R7']) AS rule_id,
    unnest([r2, r3, r4, 0, r6, r7]) AS faults,
    unnest([1, 1, id_no, copy_no, 1, 1]) AS repeat_no,
    unnest([1, 1, ids, copies, 1, 1]) AS repeats
FROM per_row
