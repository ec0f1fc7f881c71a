WITH stored AS (SELECT *, base_currency || '/' || quote_currency AS pair FROM ($stored_units))
SELECT source_id, rate_date, (a.units * b.units * c.units) / 1e24 AS cycle_product,
       abs(a.units * b.units * c.units - 1_000_000_000_000_000_000_000_000) < 10_000_000_000_000_000_000 AS consistent
FROM stored AS a JOIN stored AS b USING (source_id, rate_date) JOIN stored AS c USING (source_id, rate_date)
WHERE a.pair = 'EUR/NOK' AND b.pair = 'NOK/SEK' AND c.pair = 'SEK/EUR'
