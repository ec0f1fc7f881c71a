SELECT payload_id, source_id, fetched_at, rate_date, 'EUR' AS base_currency, code AS quote_currency,
       last(rate ORDER BY place) AS exchange_rate
FROM (
    SELECT * FROM ($payload_entries)
    QUALIFY NOT bool_or(is_malformed) OVER (PARTITION BY payload_id)
)
WHERE http_status = 200 AND code IS NOT NULL
GROUP BY ALL
