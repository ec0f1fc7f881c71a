SELECT batch_id, count(*) AS row_count, min(rate_date) AS first_date, max(rate_date) AS last_date,
       count(DISTINCT rate_date) AS date_count,
       count(DISTINCT (base_currency, quote_currency))
           FILTER (base_currency IS NOT NULL AND quote_currency IS NOT NULL) AS pair_count
FROM ($staged_lines)
GROUP BY ALL
