SELECT source_id, rate_date, base_currency, quote_currency, exchange_rate, previous_rate,
       TRY_CAST((20000 * (units - before) + sign(units - before) * before) // (2 * before) * 0.01 AS DECIMAL(18, 2))
           AS daily_change_pct
FROM (
    SELECT *, lag(exchange_rate) OVER series AS previous_rate, lag(units) OVER series AS before
    FROM ($stored_units)
    WHERE rate_date >= DATE '2024-12-16' - 30
    WINDOW series AS (PARTITION BY source_id, base_currency, quote_currency ORDER BY rate_date)
)
