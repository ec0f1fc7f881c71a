WITH bases AS (
    SELECT source_id, base_currency, rate_date, count(*) AS pairs_count, count(ytd_change_pct) AS n,
           (sum(ytd_change_pct) * 100000000)::HUGEINT AS total,
           min(ytd_change_pct) AS worst_pair, max(ytd_change_pct) AS best_pair
    FROM ($current_ytd)
    GROUP BY ALL
)
SELECT source_id, base_currency, rate_date,
       row_number() OVER (PARTITION BY source_id ORDER BY avg_ytd_change DESC NULLS LAST, base_currency)::INTEGER
           AS rank,
       pairs_count, avg_ytd_change, worst_pair, best_pair
FROM (SELECT *, ((2 * total + sign(total) * n) // (2 * n) * 0.00000001)::DECIMAL(14, 8) AS avg_ytd_change FROM bases)
