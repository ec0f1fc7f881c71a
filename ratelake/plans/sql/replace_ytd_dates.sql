WITH incoming AS ($pending_rates), batch AS (
    WITH rates AS ($merged_with_incoming)
    SELECT * EXCLUDE (exchange_rate)
    FROM ($ytd_of_rates) SEMI JOIN incoming USING (source_id, rate_date, base_currency, quote_currency)
)
SELECT *, true AS from_batch FROM batch
UNION ALL
SELECT *, false FROM ($ytd_metrics) ANTI JOIN batch USING (source_id, rate_date)
