WITH openings AS (
    SELECT source_id, currency, year(rate_date) AS sale_year, arg_min(units, rate_date) AS units
    FROM ($euro_rates)
    GROUP BY ALL
)
SELECT date_trunc('month', sale_date)::DATE AS month_start, currency, count(*) AS sale_count,
       sum(amount_local_currency)::DECIMAL(28, 2) AS amount_local, sum(amount_eur)::DECIMAL(28, 2) AS actual_eur,
       sum((200000000 * cents + sign(cents) * units) // (2 * units) * 0.01)::DECIMAL(28, 2) AS constant_eur,
       (actual_eur - constant_eur)::DECIMAL(28, 2) AS fx_effect_eur
FROM (SELECT *, year(sale_date) AS sale_year FROM ($coded_sales))
JOIN (SELECT sale_id, amount_eur FROM ($convert_amounts) WHERE amount_eur IS NOT NULL) USING (sale_id)
JOIN openings USING (source_id, currency, sale_year)
GROUP BY month_start, currency
