WITH spans AS (
    SELECT source_id, min(rate_date) AS oldest_date, max(rate_date) AS latest_date,
           count(DISTINCT rate_date) AS unique_dates, count(DISTINCT (base_currency, quote_currency)) AS unique_pairs
    FROM daily_rates
    GROUP BY ALL
)
SELECT source_id, unnest(['Daily Rates', 'YTD Metrics']) AS table_name, * EXCLUDE (source_id) FROM spans
