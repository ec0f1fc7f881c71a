SELECT source_id, rate_date, base_currency, quote_currency,
       arg_max(exchange_rate, run_id) AS exchange_rate, max(run_id) AS payload_id
FROM ($payload_pairs)
GROUP BY ALL
