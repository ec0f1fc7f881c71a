-- The last usable quote of each source, date and currency.
SELECT source_id, rate_date, quote_currency, arg_max(exchange_rate, quote_id) AS exchange_rate
FROM ($usable_quotes)
GROUP BY ALL
