SELECT *, base_currency || '/' || quote_currency AS currency_pair
FROM ($ytd_metrics)
QUALIFY rate_date = max(rate_date) OVER (PARTITION BY source_id, base_currency, quote_currency)
