-- The daily fact after the staged batches with only new keys were appended, without the ids.
SELECT * EXCLUDE (id), false AS appended FROM daily_rates
UNION ALL
SELECT source_id, rate_date, base_currency, quote_currency, exchange_rate::VARCHAR::DECIMAL(18, 8),
       TIMESTAMPTZ '2025-01-11 00:00:00+00', TIMESTAMPTZ '2025-01-11 00:00:00+00', true
FROM ($staged_lines)
WHERE batch_id IN (SELECT batch_id FROM ($upsert_counts) WHERE accepted AND rows_updated = 0)
