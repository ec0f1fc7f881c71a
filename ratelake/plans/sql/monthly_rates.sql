WITH months AS (
    SELECT source_id, base_currency, quote_currency, date_trunc('month', rate_date)::DATE AS month_start,
           arg_min(exchange_rate, rate_date) AS open_rate, arg_max(exchange_rate, rate_date) AS close_rate,
           max(rate_date) AS close_date, min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate,
           ((2 * sum(units) + count(*)) // (2 * count(*)) * 0.00000001)::DECIMAL(18, 8) AS avg_rate,
           count(*)::INTEGER AS days, arg_max(units, rate_date) AS closing
    FROM ($stored_units)
    GROUP BY ALL
), shifted AS (
    SELECT source_id, base_currency, quote_currency, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
           closing AS before
    FROM months
)
SELECT months.* EXCLUDE (closing),
       TRY_CAST((2000000 * (closing - before) + sign(closing - before) * before) // (2 * before) * 0.0001
           AS DECIMAL(10, 4)) AS change_pct
FROM months LEFT JOIN shifted USING (source_id, base_currency, quote_currency, month_start)
