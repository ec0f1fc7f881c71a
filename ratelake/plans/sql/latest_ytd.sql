SELECT source_id, rate_date, base_currency, quote_currency, currency_pair,
       ytd_avg_rate, ytd_min_rate, ytd_max_rate, ytd_change_pct, ytd_days_count
FROM ($newest_ytd)
