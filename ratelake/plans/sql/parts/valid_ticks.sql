-- The distinct ticks with a time, both codes and a usable rate, with clean codes.
SELECT DISTINCT tick_id, source_id, quoted_at, timezone('UTC', quoted_at) AS utc_time,
       upper(trim(base_currency, ' ')) AS base_currency, upper(trim(quote_currency, ' ')) AS quote_currency,
       exchange_rate
FROM rate_ticks
WHERE quoted_at IS NOT NULL AND base_currency IS NOT NULL AND quote_currency IS NOT NULL
  AND isfinite(exchange_rate) AND exchange_rate > 0
