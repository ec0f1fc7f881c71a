SELECT DISTINCT quote_id, source_id, rate_date, base_currency, quote_currency,
       CASE WHEN rate_date IS NULL OR base_currency IS NULL OR quote_currency IS NULL OR exchange_rate IS NULL
                THEN 'missing_field'
            WHEN upper(trim(base_currency, ' ')) != 'EUR' THEN 'wrong_base'
            WHEN currency_code IS NULL THEN 'unknown_currency'
            WHEN NOT isfinite(exchange_rate) OR exchange_rate <= 0 THEN 'bad_rate' END AS reason
FROM raw_quotes LEFT JOIN dim_currencies ON upper(trim(quote_currency, ' ')) = currency_code
WHERE reason IS NOT NULL
