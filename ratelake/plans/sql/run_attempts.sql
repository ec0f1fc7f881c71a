WITH paired AS (
    SELECT *, lead(status) OVER step AS next_status, lead(id) OVER step AS next_id,
           lead(execution_date) OVER step AS next_at, next_status IN ('success', 'failed') AS has_ended
    FROM run_log
    WHERE execution_date IS NOT NULL
    WINDOW step AS (PARTITION BY source_id, etl_step ORDER BY execution_date, id)
)
SELECT id AS start_id, source_id, etl_step, execution_date AS started_at,
       if(has_ended, next_status, 'unfinished') AS outcome, if(has_ended, next_id, NULL) AS end_id,
       if(has_ended, (epoch_us(next_at) - epoch_us(execution_date)) // 1000000, NULL) AS elapsed_seconds
FROM paired
WHERE status = 'running'
