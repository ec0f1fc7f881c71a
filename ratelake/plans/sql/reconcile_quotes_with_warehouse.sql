WITH matched AS (
    SELECT source_id, rate_date, units AS stored, (fresh.exchange_rate::DECIMAL(38, 8) * 100000000)::HUGEINT AS derived
    FROM ($stored_units) FULL JOIN ($cross_rates) AS fresh USING (source_id, rate_date, base_currency, quote_currency)
)
SELECT source_id, date_trunc('month', rate_date)::DATE AS month_start,
       count(*) - count(derived) AS only_stored, count(*) - count(stored) AS only_derived,
       count(*) FILTER (stored = derived) AS same_rate, count(*) FILTER (stored != derived) AS different_rate,
       TRY_CAST(max((200000000 * abs(derived - stored) + stored) // (2 * stored)) * 0.000001 AS DECIMAL(18, 6))
           AS max_difference_pct
FROM matched
GROUP BY ALL
