-- All pair rates among the relation `codes`, from the relation `quotes`, which has one row per run, day and currency.
WITH legs AS (
    SELECT run_id, source_id, rate_date, quote_currency AS code, exchange_rate AS rate
    FROM quotes
    WHERE quote_currency IN (SELECT code FROM codes)
    UNION ALL
    SELECT run_id, source_id, rate_date, 'EUR', 1
    FROM quotes
    GROUP BY run_id, source_id, rate_date
    HAVING NOT bool_or(quote_currency = 'EUR')
)
SELECT run_id, source_id, rate_date, base.code AS base_currency, quote.code AS quote_currency,
       TRY_CAST(printf('%.8f', quote.rate / base.rate) AS DECIMAL(18, 8)) AS exchange_rate
FROM legs AS base JOIN legs AS quote USING (run_id, source_id, rate_date)
WHERE base.code != quote.code AND exchange_rate > 0
