SELECT sale_id, sold_at, tick_id, quoted_at, exchange_rate AS fx_to_eur,
       amount_local_currency::DOUBLE / exchange_rate AS amount_eur
FROM ($coded_sales) AS sales
LEFT JOIN (SELECT * FROM ($valid_ticks) WHERE base_currency = 'EUR') AS ticks
  ON sales.source_id = ticks.source_id AND currency = quote_currency
 AND epoch_us(quoted_at) BETWEEN epoch_us(sold_at) - 86400000000 AND epoch_us(sold_at)
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY quoted_at DESC, tick_id DESC) = 1
