WITH incoming AS ($pending_rates), rates AS ($merged_with_incoming)
SELECT source_id, count(*) AS daily_rows, count(*) AS ytd_rows, max(rate_date) AS latest_date,
       count(DISTINCT (base_currency, quote_currency)) AS pair_count,
       sum(exchange_rate)::DECIMAL(28, 8) AS rate_sum, sum(ytd_avg_rate)::DECIMAL(28, 8) AS ytd_avg_sum
FROM ($ytd_of_rates)
GROUP BY ALL
