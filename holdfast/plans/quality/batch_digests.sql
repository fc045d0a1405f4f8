WITH numbered AS MATERIALIZED (
    SELECT * REPLACE (round(monthly_charges * 100)::HUGEINT AS monthly_charges), row_number() OVER () AS row_no
    FROM {{finite_rows subscriber_months}}
),
texts AS (
    SELECT batch_month, string_agg(coalesce(cell, '<null>'), '|' ORDER BY ordinal) AS row_text
    FROM {{raw_cells numbered}}
    GROUP BY row_no, batch_month
)
SELECT
    batch_month,
    count(*) AS row_count,
    (sum(('0x' || sha256(row_text)[:8])::BIGINT) % 9223372036854775808)::BIGINT AS digest
FROM texts
GROUP BY batch_month
