-- The daily log return of each rate against the euro.
SELECT source_id, quote_currency, rate_date, ln(exchange_rate::DOUBLE / lag(exchange_rate::DOUBLE) OVER series) AS move
FROM daily_rates
WHERE base_currency = 'EUR'
WINDOW series AS (PARTITION BY source_id, quote_currency ORDER BY rate_date)
