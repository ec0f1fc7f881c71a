WITH moves AS (SELECT * FROM ($euro_returns) WHERE move IS NOT NULL)
SELECT source_id, a.quote_currency AS currency_a, b.quote_currency AS currency_b, count(*) AS days,
       CASE WHEN count(DISTINCT a.move) > 1 AND count(DISTINCT b.move) > 1 THEN corr(a.move, b.move) END AS correlation
FROM moves AS a JOIN moves AS b USING (source_id, rate_date)
WHERE a.quote_currency < b.quote_currency
GROUP BY ALL
HAVING count(*) >= 20
