WITH RECURSIVE refined AS (
    SELECT 0 AS iteration, source_id, rate_date, quote_currency, ln(exchange_rate) AS x,
           median(ln(exchange_rate)) OVER (PARTITION BY rate_date, quote_currency) AS centre
    FROM ($votes)
    UNION ALL
    SELECT iteration + 1, source_id, rate_date, quote_currency, x, sum(weight * x) OVER market / sum(weight) OVER market
    FROM (
        SELECT *, median(abs(x - centre)) OVER (PARTITION BY source_id) AS spread,
               1 / (1e-8 + spread ** 2 + (x - centre) ** 2) AS weight
        FROM refined
        WHERE iteration < 5
    )
    WINDOW market AS (PARTITION BY rate_date, quote_currency)
)
SELECT rate_date, quote_currency, count(*) AS source_count, exp(any_value(centre)) AS consensus_rate
FROM refined
WHERE iteration = 5
GROUP BY ALL
