SELECT source_id, rate_date, base_currency, quote_currency, count(*) AS staged_rows,
       count(DISTINCT batch_id) AS batch_count, max(line_id) AS last_line_id, count(id) > 0 AS already_stored
FROM ($staged_lines) LEFT JOIN daily_rates USING (source_id, rate_date, base_currency, quote_currency)
WHERE rate_date IS NOT NULL AND base_currency IS NOT NULL AND quote_currency IS NOT NULL
GROUP BY ALL
HAVING staged_rows > 1 OR already_stored
