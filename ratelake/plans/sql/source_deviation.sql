SELECT source_id, count(*) AS quotes_compared, median(deviation) AS median_deviation_pct,
       max(deviation) AS max_deviation_pct, count(*) FILTER (deviation > 1) AS outliers
FROM (
    SELECT source_id, abs(exchange_rate / consensus_rate - 1) * 100 AS deviation
    FROM ($votes) JOIN ($consensus_rates) USING (rate_date, quote_currency)
    WHERE source_count >= 3
)
GROUP BY ALL
