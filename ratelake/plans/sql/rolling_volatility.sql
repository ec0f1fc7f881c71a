SELECT source_id, rate_date, base_currency, quote_currency, exchange_rate,
       ((root + (spread >= 2500 * n * n * (2 * root + 1) * (2 * root + 1))::INTEGER) * 0.000001)::DECIMAL(18, 6)
           AS rolling_30d_stddev
FROM (
    SELECT *, count(*) OVER recent AS n, sum(units) OVER recent AS total,
           n * sum(units * units) OVER recent - total * total AS spread,
           floor(sqrt(spread) / (100 * n))::HUGEINT AS root
    FROM ($stored_units)
    WINDOW recent AS (PARTITION BY source_id, base_currency, quote_currency ORDER BY rate_date ROWS 29 PRECEDING)
)
