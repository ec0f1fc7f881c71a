SELECT source_id, base_currency, quote_currency, count(DISTINCT rate_date) AS days_available,
       min(rate_date) AS first_date, max(rate_date) AS last_date
FROM daily_rates
GROUP BY ALL
