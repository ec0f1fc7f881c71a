WITH months AS (
    SELECT date_trunc('month', timezone('UTC', execution_date))::DATE AS month_start, etl_step,
           count(*) FILTER (status = 'running') AS started, count(*) FILTER (status = 'success') AS succeeded,
           count(*) FILTER (status = 'failed') AS failed,
           coalesce(sum(rows_processed) FILTER (status = 'success'), 0)::BIGINT AS rows_processed,
           list(duration_seconds ORDER BY duration_seconds) FILTER (status = 'success' AND duration_seconds IS NOT NULL)
               AS durations
    FROM run_log
    WHERE execution_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (durations), durations[(len(durations) + 1) // 2] AS median_seconds,
       durations[(95 * len(durations) + 99) // 100] AS p95_seconds, durations[-1] AS max_seconds
FROM months
