SELECT source_id, quote_currency AS currency, rate_date AS sale_date, rate_date, exchange_rate, units
FROM ($stored_units)
WHERE base_currency = 'EUR'
