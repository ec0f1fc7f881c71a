SELECT source_id, rate_date AS month_end, base_currency, quote_currency, ytd_avg_rate, ytd_change_pct, ytd_days_count
FROM ($ytd_metrics)
WHERE year(rate_date) = 2024 AND day(rate_date + 1) = 1
