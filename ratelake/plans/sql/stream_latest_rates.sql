SELECT source_id, base_currency, quote_currency, tick_id, quoted_at, exchange_rate
FROM ($valid_ticks)
WINDOW newest_first AS (PARTITION BY source_id, base_currency, quote_currency ORDER BY quoted_at DESC, tick_id DESC)
QUALIFY row_number() OVER newest_first = 1
