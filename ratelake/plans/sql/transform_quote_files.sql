WITH codes AS ($configured_codes), good_lines AS (
    SELECT * FROM ($csv_scan_quotes)
    QUALIFY bool_and(coalesce(
        rate_date IS NOT NULL AND base_currency = 'EUR' AND quote_currency IS NOT NULL
            AND isfinite(exchange_rate) AND exchange_rate > 0,
        false
    )) OVER (PARTITION BY file_id)
), quotes AS (
    SELECT file_id AS run_id, source_id, rate_date, quote_currency, arg_max(exchange_rate, line_no) AS exchange_rate
    FROM good_lines
    GROUP BY ALL
), rates AS (
    -- Each file is a history of its own.
    SELECT * REPLACE (run_id AS source_id) FROM ($pairs_of_quotes)
)
SELECT file_id, quote_files.source_id, metrics.* EXCLUDE (source_id)
FROM ($ytd_of_rates) AS metrics JOIN quote_files ON metrics.source_id = file_id
