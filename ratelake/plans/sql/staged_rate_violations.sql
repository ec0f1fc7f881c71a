WITH verdicts AS (
    SELECT line_id, batch_id, source_id,
           rate_date IS NULL OR base_currency IS NULL OR quote_currency IS NULL OR exchange_rate IS NULL AS not_null,
           length(base_currency) > 3 OR length(quote_currency) > 3
               OR NOT isfinite(exchange_rate) OR abs(exchange_rate) >= 1e10 AS type,
           isnan(exchange_rate) OR exchange_rate < 1e-8 AS positive_rate,
           base_currency = quote_currency AS distinct_currencies,
           base_currency NOT IN (SELECT currency_code FROM dim_currencies)
               OR quote_currency NOT IN (SELECT currency_code FROM dim_currencies) AS known_currency
    FROM ($staged_lines)
)
SELECT line_id, rule, batch_id, source_id
FROM verdicts UNPIVOT (is_broken FOR rule IN (not_null, type, positive_rate, distinct_currencies, known_currency))
WHERE is_broken
