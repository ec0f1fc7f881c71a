SELECT 'dim_currencies' AS table_name, count(*) AS row_count FROM dim_currencies
UNION ALL SELECT 'daily_rates', count(*) FROM daily_rates
UNION ALL SELECT 'ytd_rates', count(*) FROM ($ytd_metrics)
UNION ALL SELECT 'run_log', count(*) FROM run_log
