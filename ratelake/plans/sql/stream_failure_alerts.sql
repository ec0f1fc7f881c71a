SELECT id, source_id, etl_step, execution_date, error_message, last_success_id,
       row_number() OVER (PARTITION BY source_id, etl_step, last_success_id ORDER BY id) AS failures_in_a_row
FROM (
    SELECT *, max(id) FILTER (status = 'success') OVER (PARTITION BY source_id, etl_step ORDER BY id) AS last_success_id
    FROM run_log
)
WHERE status = 'failed'
