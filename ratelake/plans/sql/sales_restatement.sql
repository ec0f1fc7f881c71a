WITH incoming AS ($pending_rates), new_rates AS (
    SELECT source_id, quote_currency AS currency, rate_date AS sale_date, exchange_rate AS new_rate,
           (exchange_rate::DECIMAL(38, 8) * 100000000)::HUGEINT AS units
    FROM ($merged_with_incoming)
    WHERE base_currency = 'EUR'
)
SELECT sale_id, sale_date, fx_to_eur AS old_rate, new_rate, amount_eur AS old_amount_eur,
       $cents_in_euros AS new_amount_eur,
       (new_amount_eur - old_amount_eur)::DECIMAL(18, 2) AS difference_eur
FROM ($convert_amounts) JOIN ($coded_sales) USING (sale_id, sale_date)
LEFT JOIN new_rates USING (source_id, currency, sale_date)
WHERE old_amount_eur IS DISTINCT FROM new_amount_eur
