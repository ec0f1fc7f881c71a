SELECT source_id, year(rate_date)::INTEGER AS rate_year, count(*) AS daily_rows, count(*) AS ytd_rows,
       max(rate_date) AS latest_date, sum(exchange_rate)::DECIMAL(28, 8) AS rate_sum,
       sum(ytd_avg_rate)::DECIMAL(28, 8) AS ytd_avg_sum, sum(ytd_days_count)::BIGINT AS ytd_days_sum
FROM ($etl_daily_run)
GROUP BY ALL
