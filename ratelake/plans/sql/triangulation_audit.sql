SELECT source_id, rate_date, base_currency, quote_currency, exchange_rate, count(*)::INTEGER AS triangles,
       count_if(gap >= 1000)::INTEGER AS broken_triangles,
       TRY_CAST(max(gap) * 0.000001 AS DECIMAL(18, 6)) AS worst_gap_pct,
       count(*) >= 2 AND min(gap) >= 1000 AS suspect
FROM ($triangles)
GROUP BY ALL
HAVING max(gap) >= 1000
