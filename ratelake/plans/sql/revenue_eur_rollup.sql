SELECT coalesce(sale_month, 'total') AS month, coalesce(code, 'total') AS currency, count(*) AS sale_count,
       count(*) - count(amount_eur) AS unconverted_count, coalesce(sum(amount_eur), 0)::DECIMAL(28, 2) AS revenue_eur
FROM (
    SELECT coalesce(strftime(sale_date, '%Y-%m'), 'none') AS sale_month, coalesce(currency, 'none') AS code, amount_eur
    FROM ($convert_amounts_last_known)
)
GROUP BY CUBE (sale_month, code)
