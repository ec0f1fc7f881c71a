-- The staged rows with clean codes.
SELECT * REPLACE (upper(trim(base_currency, ' ')) AS base_currency, upper(trim(quote_currency, ' ')) AS quote_currency)
FROM staged_rates
