SELECT row_number() OVER (ORDER BY execution_date DESC NULLS LAST, id DESC)::INTEGER AS rank,
       id, source_id, execution_date, etl_step, status, TRY_CAST(rows_processed AS INTEGER) AS rows_processed,
       duration_seconds, error_message
FROM run_log
QUALIFY rank <= 20
