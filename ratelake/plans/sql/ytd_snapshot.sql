SELECT source_id, rate_date, currency_pair, ytd_avg_rate AS avg_rate_ytd, ytd_min_rate AS min_rate_ytd,
       ytd_max_rate AS max_rate_ytd, ytd_first_rate AS rate_jan_1, ytd_last_rate AS rate_current,
       ytd_change_pct AS change_pct_ytd, ytd_days_count AS trading_days
FROM ($newest_ytd)
WHERE currency_pair = 'EUR/NOK'
