WITH incoming AS ($stream_payload_ingest), rates AS ($merged_with_incoming)
SELECT * FROM rates JOIN ($ytd_of_rates) USING (source_id, rate_date, base_currency, quote_currency, exchange_rate)
