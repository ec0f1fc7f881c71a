SELECT source_id, rate_date, base_currency, quote_currency, arg_max(exchange_rate, run_id) AS exchange_rate,
       max(run_id) AS payload_id, arg_max(fetched_at, run_id) AS fetched_at, count(*) AS versions
FROM ($payload_pairs) JOIN (SELECT DISTINCT payload_id AS run_id, fetched_at FROM feed_payloads) USING (run_id)
WHERE fetched_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'
GROUP BY ALL
