SELECT source_id, base_currency, quote_currency, min(rate_date) AS from_date, max(rate_date) AS to_date,
       count(*) AS days, exchange_rate
FROM (
    SELECT *, row_number() OVER series - row_number() OVER same_rate AS run
    FROM daily_rates
    WINDOW series AS (PARTITION BY source_id, base_currency, quote_currency ORDER BY rate_date),
           same_rate AS (PARTITION BY source_id, base_currency, quote_currency, exchange_rate ORDER BY rate_date)
)
GROUP BY source_id, base_currency, quote_currency, exchange_rate, run
HAVING count(*) >= 5
