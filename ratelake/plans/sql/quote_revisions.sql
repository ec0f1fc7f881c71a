SELECT source_id, rate_date, quote_currency, count(*) AS deliveries, count(*) FILTER (is_revision) AS revisions,
       arg_min(exchange_rate, quote_id) AS first_rate, arg_max(exchange_rate, quote_id) AS final_rate,
       arg_max(received_at, quote_id) FILTER (is_revision) AS last_revised_at
FROM (
    SELECT *, exchange_rate != lag(exchange_rate) OVER sent AS is_revision
    FROM ($usable_quotes)
    WINDOW sent AS (PARTITION BY source_id, rate_date, quote_currency ORDER BY quote_id)
)
GROUP BY ALL
HAVING revisions > 0
