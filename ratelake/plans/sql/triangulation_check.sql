SELECT source_id, rate_date, exchange_rate AS stored_rate,
       TRY_CAST((product + 50000000) // 100000000 * 0.00000001 AS DECIMAL(18, 8)) AS calculated_rate,
       TRY_CAST(gap * 0.000001 AS DECIMAL(18, 6)) AS difference_pct, gap < 1000 AS consistent
FROM ($triangles)
WHERE base_currency = 'EUR' AND via = 'SEK' AND quote_currency = 'NOK'
