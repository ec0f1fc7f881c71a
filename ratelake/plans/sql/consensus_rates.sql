SELECT rate_date, quote_currency, count(*) AS source_count, median(exchange_rate) AS consensus_rate,
       min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate
FROM ($votes)
GROUP BY ALL
