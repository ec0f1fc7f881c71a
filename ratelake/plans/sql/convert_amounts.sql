SELECT sale_id, sale_date, product_id, amount_local_currency, local_currency, exchange_rate AS fx_to_eur,
       $cents_in_euros AS amount_eur
FROM ($coded_sales) LEFT JOIN ($euro_rates) USING (source_id, currency, sale_date)
WHERE sale_date >= '2024-01-01'
