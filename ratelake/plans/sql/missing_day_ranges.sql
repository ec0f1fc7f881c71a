WITH calendar AS (
    SELECT source_id, unnest(generate_series(min(rate_date), DATE '2024-12-16', INTERVAL 1 DAY))::DATE AS rate_date
    FROM daily_rates
    GROUP BY source_id
), trading AS (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY rate_date) AS day_number
    FROM calendar
    WHERE isodow(rate_date) <= 5 AND rate_date NOT IN (SELECT holiday_date FROM market_holidays)
), missing AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY source_id ORDER BY rate_date) AS run
    FROM trading ANTI JOIN daily_rates USING (source_id, rate_date)
)
SELECT source_id, min(rate_date) AS from_date, max(rate_date) AS to_date, count(*) AS missing_days
FROM missing
GROUP BY source_id, run
