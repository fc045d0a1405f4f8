WITH checks AS MATERIALIZED (
    SELECT batch_month, check_name, status, year(batch_month) * 12 + month(batch_month) AS month_no
    FROM {{monitor_batches}}
),
islands AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY check_name, status = 'ok' ORDER BY month_no) AS island
    FROM checks
),
escalated AS (
    SELECT
        now.batch_month,
        now.check_name,
        now.status,
        earlier.status AS previous_status,
        if(now.status = 'warn' AND earlier.status = 'warn', 'alert', now.status) AS final_status,
        if(now.status = 'ok', 0, row_number() OVER run)::INT AS streak
    FROM islands AS now
    LEFT JOIN checks AS earlier ON earlier.check_name = now.check_name AND earlier.month_no = now.month_no - 1
    WINDOW run AS (PARTITION BY now.check_name, now.status = 'ok', island ORDER BY now.month_no)
)
SELECT *, bool_or(final_status = 'alert') OVER (PARTITION BY batch_month) AS hold_decisions FROM escalated
