WITH scaled AS (
    SELECT *, (coalesce(ytd_std_dev, 0)::DECIMAL(38, 8) * 100000000)::HUGEINT AS deviation,
           (ytd_avg_rate::DECIMAL(38, 8) * 100000000)::HUGEINT AS mean,
           ((2000000 * deviation + mean) // (2 * mean) * 0.0001)::DECIMAL(10, 4) AS volatility_pct
    FROM ($current_ytd)
)
SELECT source_id,
       row_number() OVER (PARTITION BY source_id ORDER BY volatility_pct DESC, base_currency, quote_currency)::INTEGER
           AS rank,
       rate_date, base_currency, quote_currency, ytd_avg_rate, ytd_std_dev, volatility_pct
FROM scaled
QUALIFY rank <= 10
