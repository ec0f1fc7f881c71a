WITH faults AS (
    SELECT source_id, 'missing_pairs' AS check_name, 42 - count(*) AS amount FROM ($pair_coverage) GROUP BY ALL
    UNION ALL SELECT source_id, 'days_behind', DATE '2024-12-16' - max(rate_date) FROM daily_rates GROUP BY ALL
    UNION ALL SELECT source_id, 'incomplete_dates', 1 FROM ($incomplete_dates)
    UNION ALL SELECT source_id, 'broken_triangles', 1 FROM ($triangulation_check) WHERE NOT consistent
    UNION ALL
    SELECT source_id, 'missing_trading_days', 1
    FROM ($date_spine)
    WHERE records_found = 0 AND isodow(check_date) <= 5 AND check_date NOT IN (SELECT holiday_date FROM market_holidays)
    UNION ALL
    SELECT source_id, 'unsuccessful_steps', (status != 'success')::INTEGER
    FROM run_log
    QUALIFY row_number() OVER (PARTITION BY source_id, etl_step ORDER BY execution_date DESC NULLS LAST, id DESC) = 1
), checks AS (
    SELECT source_id,
           unnest(['missing_pairs', 'incomplete_dates', 'missing_trading_days', 'broken_triangles', 'days_behind',
                   'unsuccessful_steps']) AS check_name
    FROM (SELECT DISTINCT source_id FROM daily_rates)
)
SELECT source_id, check_name, greatest(sum(amount), 0)::BIGINT AS findings,
       findings <= if(check_name = 'days_behind', 1, 0) AS passed
FROM checks LEFT JOIN faults USING (source_id, check_name)
GROUP BY source_id, check_name
