-- The distinct raw quotes from which rates may be derived, with clean codes.
SELECT DISTINCT quote_id, source_id, rate_date, upper(trim(quote_currency, ' ')) AS quote_currency,
       exchange_rate, received_at
FROM raw_quotes
WHERE rate_date IS NOT NULL AND upper(trim(base_currency, ' ')) = 'EUR' AND quote_currency IS NOT NULL
  AND isfinite(exchange_rate) AND exchange_rate > 0
