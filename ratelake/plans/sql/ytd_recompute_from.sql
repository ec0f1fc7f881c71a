WITH corrected AS (
    SELECT source_id, rate_date, base_currency, quote_currency,
           coalesce(pending.exchange_rate, daily_rates.exchange_rate) AS exchange_rate,
           min(rate_date) FILTER (pending.exchange_rate != daily_rates.exchange_rate) OVER (PARTITION BY source_id)
               AS start_date
    FROM daily_rates LEFT JOIN ($pending_rates) AS pending USING (source_id, rate_date, base_currency, quote_currency)
), rebuilt AS (
    WITH rates AS (SELECT * FROM corrected)
    SELECT * EXCLUDE (exchange_rate) FROM ($ytd_of_rates)
)
SELECT source_id, rate_date, base_currency, quote_currency, start_date,
       rebuilt.* EXCLUDE (source_id, rate_date, base_currency, quote_currency),
       rebuilt IS DISTINCT FROM original AS changed
FROM rebuilt
JOIN corrected USING (source_id, rate_date, base_currency, quote_currency)
JOIN ($ytd_metrics) AS original USING (source_id, rate_date, base_currency, quote_currency)
WHERE rate_date >= start_date
