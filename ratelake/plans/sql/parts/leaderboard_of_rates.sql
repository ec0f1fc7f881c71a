-- The euro pairs of the relation `rates` on each source's latest date, ranked by their change.
SELECT source_id, 'EUR/' || quote_currency AS currency_pair, rate_date,
       row_number() OVER (PARTITION BY source_id ORDER BY ytd_change_pct DESC NULLS LAST, quote_currency)::INTEGER
           AS rank,
       ytd_first_rate AS rate_jan_1, ytd_last_rate AS rate_latest, ytd_change_pct AS change_pct,
       ytd_min_rate AS min_ytd, ytd_max_rate AS max_ytd, ytd_avg_rate AS avg_ytd, ytd_std_dev AS std_dev_ytd,
       ytd_days_count AS days
FROM (SELECT * FROM ($ytd_of_rates) QUALIFY rate_date = max(rate_date) OVER (PARTITION BY source_id))
WHERE base_currency = 'EUR'
