WITH codes AS ($configured_codes), quotes AS (
    SELECT 0 AS run_id, source_id, utc_time::DATE AS rate_date, quote_currency,
           last(exchange_rate ORDER BY quoted_at, tick_id) AS exchange_rate
    FROM ($valid_ticks)
    WHERE base_currency = 'EUR'
    GROUP BY ALL
)
SELECT closes.* EXCLUDE (run_id), daily_rates.exchange_rate AS previous_rate
FROM ($pairs_of_quotes) AS closes LEFT JOIN daily_rates USING (source_id, rate_date, base_currency, quote_currency)
