WITH compared AS (
    SELECT *, list(units) OVER before AS recent, list_sort(recent)[5] AS usual
    FROM ($stored_units)
    WINDOW before AS (
        PARTITION BY source_id, base_currency, quote_currency ORDER BY rate_date
        ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING
    )
)
SELECT source_id, rate_date, base_currency, quote_currency, exchange_rate,
       (usual * 0.00000001)::DECIMAL(18, 8) AS reference_rate,
       TRY_CAST((2000000 * (units - usual) + sign(units - usual) * usual) // (2 * usual) * 0.0001 AS DECIMAL(18, 4))
           AS deviation_pct
FROM compared
WHERE len(recent) = 9 AND 20 * abs(units - usual) > usual
