WITH silences AS (
    SELECT *, epoch_us(quoted_at) - epoch_us(lag(quoted_at) OVER (PARTITION BY source_id ORDER BY quoted_at)) AS silence
    FROM (SELECT DISTINCT tick_id, source_id, quoted_at FROM rate_ticks WHERE quoted_at IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (silence > 1800000000) OVER (PARTITION BY source_id ORDER BY quoted_at) AS session
    FROM silences
)
SELECT source_id, min(quoted_at) AS first_tick_at, max(quoted_at) AS last_tick_at, count(*) AS tick_count
FROM numbered
GROUP BY source_id, session
