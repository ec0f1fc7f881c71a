SELECT count(*) AS daily_rows, count(*) AS ytd_rows, max(rate_date) AS latest_date,
       count(DISTINCT (base_currency, quote_currency)) AS pair_count
FROM daily_rates
