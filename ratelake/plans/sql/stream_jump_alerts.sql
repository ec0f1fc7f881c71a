SELECT tick_id, source_id, base_currency, quote_currency, quoted_at, exchange_rate,
       lag(exchange_rate) OVER (PARTITION BY source_id, base_currency, quote_currency ORDER BY quoted_at, tick_id)
           AS previous_rate,
       (exchange_rate / previous_rate - 1) * 100 AS change_pct
FROM ($valid_ticks)
QUALIFY abs(change_pct) > 1
