SELECT source_id, base_currency, quote_currency, timezone('UTC', date_trunc('hour', utc_time)) AS hour_start,
       first(exchange_rate ORDER BY quoted_at, tick_id) AS open_rate, max(exchange_rate) AS high_rate,
       min(exchange_rate) AS low_rate, last(exchange_rate ORDER BY quoted_at, tick_id) AS close_rate,
       avg(exchange_rate) AS avg_rate, count(*) AS tick_count
FROM ($valid_ticks)
GROUP BY ALL
