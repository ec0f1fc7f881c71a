WITH calendar AS (
    SELECT source_id, unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS rate_date
    FROM daily_rates
    GROUP BY source_id
)
SELECT source_id, rate_date AS check_date, count(id) AS records_found
FROM calendar LEFT JOIN daily_rates USING (source_id, rate_date)
GROUP BY ALL
