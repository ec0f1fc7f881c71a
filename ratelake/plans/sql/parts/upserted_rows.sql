-- The daily fact after an upsert of the staged batches, without the ids, whose values are open.
WITH incoming AS ($pending_rates)
SELECT merged.* EXCLUDE (action),
       CASE WHEN action = 'inserted' THEN TIMESTAMPTZ '2025-01-11 00:00:00+00' ELSE created_at END AS created_at,
       CASE WHEN action = 'kept' THEN updated_at ELSE TIMESTAMPTZ '2025-01-11 00:00:00+00' END AS updated_at,
       action
FROM ($merged_with_incoming) AS merged
LEFT JOIN daily_rates USING (source_id, rate_date, base_currency, quote_currency)
