WITH latest AS ($latest_rates)
SELECT 'base' AS selection, source_id, currency_pair, rate_date, exchange_rate FROM latest WHERE base_currency = 'EUR'
UNION ALL
SELECT 'basket', source_id, currency_pair, rate_date, exchange_rate
FROM latest
WHERE list_has_all(['EUR', 'NOK', 'SEK'], [base_currency, quote_currency])
