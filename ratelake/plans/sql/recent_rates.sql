SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY rate_date DESC)::INTEGER AS rank
FROM daily_rates
WHERE base_currency = 'EUR' AND quote_currency = 'NOK'
QUALIFY rank <= 10
