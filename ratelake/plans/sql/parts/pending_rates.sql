-- The last accepted line of each key, rounded to 8 places.
SELECT source_id, rate_date, base_currency, quote_currency,
       arg_max(exchange_rate, line_id)::VARCHAR::DECIMAL(18, 8) AS exchange_rate
FROM ($accepted_lines)
GROUP BY ALL
