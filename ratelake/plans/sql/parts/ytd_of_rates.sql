-- Each row of the relation `rates` with its nine year-to-date statistics.
-- Rates are whole units of 1e-8, and (2a + b) // 2b is a / b rounded half up.
WITH running AS (
    SELECT source_id, rate_date, base_currency, quote_currency, exchange_rate, units,
           count(*) OVER year_so_far AS n,
           sum(units) OVER year_so_far AS total,
           n * sum(units * units) OVER year_so_far - total * total AS spread,
           floor(sqrt(nullif(spread, 0)) / n)::HUGEINT AS root,
           min(exchange_rate) OVER year_so_far AS lowest,
           max(exchange_rate) OVER year_so_far AS highest,
           first(units) OVER year_so_far AS opening
    FROM (SELECT *, (exchange_rate::DECIMAL(38, 8) * 100000000)::HUGEINT AS units FROM rates)
    WINDOW year_so_far AS (PARTITION BY source_id, base_currency, quote_currency, year(rate_date) ORDER BY rate_date)
)
SELECT source_id, rate_date, base_currency, quote_currency, exchange_rate,
       ((2 * total + n) // (2 * n) * 0.00000001)::DECIMAL(18, 8) AS ytd_avg_rate,
       lowest AS ytd_min_rate,
       highest AS ytd_max_rate,
       (opening * 0.00000001)::DECIMAL(18, 8) AS ytd_first_rate,
       exchange_rate AS ytd_last_rate,
       n::INTEGER AS ytd_days_count,
       TRY_CAST((2 * nullif(spread, 0) + n * n * 100000000) // (n * n * 200000000) * 0.00000001 AS DECIMAL(18, 8))
           AS ytd_variance,
       ((root + (4 * spread >= n * n * (2 * root + 1) * (2 * root + 1))::INTEGER) * 0.00000001)::DECIMAL(18, 8)
           AS ytd_std_dev,
       TRY_CAST((2000000 * (units - opening) + sign(units - opening) * opening) // (2 * opening) * 0.0001
           AS DECIMAL(10, 4)) AS ytd_change_pct
FROM running
