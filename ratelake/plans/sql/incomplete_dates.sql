WITH currencies AS (
    SELECT source_id, count(DISTINCT code) AS n
    FROM (SELECT source_id, unnest([base_currency, quote_currency]) AS code FROM daily_rates)
    GROUP BY ALL
)
SELECT source_id, rate_date, count(DISTINCT (base_currency, quote_currency)) AS pair_count,
       n * (n - 1) AS expected_pairs
FROM daily_rates JOIN currencies USING (source_id)
GROUP BY source_id, rate_date, n
HAVING pair_count < n * (n - 1)
