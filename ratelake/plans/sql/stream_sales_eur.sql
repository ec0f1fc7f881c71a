SELECT sale_date, upper(trim(local_currency, ' ')) AS currency, count(*) AS sale_count,
       count(amount_eur) AS converted_count, coalesce(sum(amount_eur), 0)::DECIMAL(28, 2) AS revenue_eur
FROM ($convert_amounts)
WHERE local_currency IS NOT NULL
GROUP BY ALL
