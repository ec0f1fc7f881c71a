WITH effects AS (
    SELECT line_id,
           id IS NULL AND line_id = min(line_id) OVER (PARTITION BY source_id, rate_date, base_currency, quote_currency)
               AS inserts
    FROM ($accepted_lines) LEFT JOIN daily_rates USING (source_id, rate_date, base_currency, quote_currency)
)
SELECT batch_id, count(inserts) > 0 AS accepted, count(*) FILTER (inserts) AS rows_inserted,
       count(*) FILTER (NOT inserts) AS rows_updated, count(*) - count(inserts) AS rows_refused
FROM staged_rates LEFT JOIN effects USING (line_id)
GROUP BY ALL
