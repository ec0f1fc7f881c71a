WITH examples AS (
    SELECT quote_currency, date_trunc('month', rate_date)::DATE AS month_start,
           lag(move) OVER (PARTITION BY source_id, quote_currency ORDER BY rate_date) AS x, move AS y
    FROM ($euro_returns)
    QUALIFY abs(x) < 0.05 AND abs(y) < 0.05
), fits AS (
    SELECT quote_currency, months.month_start, count(*) AS train_rows,
           if(min(x) < max(x), regr_slope(y, x), 0) AS slope, avg(y) - slope * avg(x) AS intercept
    FROM (SELECT DISTINCT quote_currency, month_start FROM examples) AS months JOIN examples USING (quote_currency)
    WHERE examples.month_start < months.month_start
    GROUP BY quote_currency, months.month_start
    HAVING count(*) >= 30
)
SELECT quote_currency, month_start, train_rows, count(*) AS test_rows, intercept, slope,
       avg(abs(y - intercept - slope * x)) AS model_mae, avg(abs(y)) AS naive_mae
FROM examples JOIN fits USING (quote_currency, month_start)
GROUP BY ALL
