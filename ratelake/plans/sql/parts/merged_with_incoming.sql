-- The daily fact after an upsert of the relation `incoming`.
SELECT source_id, rate_date, base_currency, quote_currency,
       coalesce(incoming.exchange_rate, daily_rates.exchange_rate) AS exchange_rate,
       CASE WHEN id IS NULL THEN 'inserted' WHEN incoming.exchange_rate IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM daily_rates FULL JOIN incoming USING (source_id, rate_date, base_currency, quote_currency)
