-- How the relation `stored` differs from the relation `expected`, both of year-to-date rows.
WITH compared AS (
    SELECT source_id, rate_date, base_currency, quote_currency, stored.ytd_avg_rate, stored.ytd_change_pct,
           expected.ytd_days_count IS NOT NULL AS is_expected, stored.ytd_days_count IS NOT NULL AS is_stored,
           equal.ytd_days_count IS NOT NULL AS is_right
    FROM expected
    FULL JOIN stored USING (source_id, rate_date, base_currency, quote_currency)
    LEFT JOIN (FROM expected INTERSECT FROM stored) AS equal USING (source_id, rate_date, base_currency, quote_currency)
)
SELECT source_id, base_currency, quote_currency,
       count(*) FILTER (is_expected) AS daily_rows,
       count(*) FILTER (is_stored) AS ytd_rows,
       max(rate_date) FILTER (is_expected) AS daily_latest,
       max(rate_date) FILTER (is_stored) AS ytd_latest,
       count(*) FILTER (NOT is_stored) AS missing_rows,
       count(*) FILTER (NOT is_expected) AS orphan_rows,
       count(*) FILTER (is_expected AND is_stored AND NOT is_right) AS outdated_rows,
       min(rate_date) FILTER (NOT is_right) AS rebuild_from,
       last(ytd_avg_rate ORDER BY rate_date) FILTER (is_stored) AS reported_avg_rate,
       last(ytd_change_pct ORDER BY rate_date) FILTER (is_stored) AS reported_change_pct
FROM compared
GROUP BY ALL
