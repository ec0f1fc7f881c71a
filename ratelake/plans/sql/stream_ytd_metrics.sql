SELECT source_id, base_currency, quote_currency, year(rate_date)::INTEGER AS rate_year,
       * EXCLUDE (source_id, base_currency, quote_currency)
FROM ($ytd_metrics)
QUALIFY rate_date = max(rate_date) OVER (PARTITION BY source_id, base_currency, quote_currency, year(rate_date))
