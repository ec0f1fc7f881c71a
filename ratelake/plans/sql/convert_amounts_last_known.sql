WITH priced AS (
    SELECT sale_id, sales.sale_date, sales.currency, cents,
           if(sales.currency = 'EUR', sales.sale_date, rate_date) AS rate_date,
           if(sales.currency = 'EUR', 100000000, units) AS units
    FROM ($coded_sales) AS sales
    ASOF LEFT JOIN ($euro_rates) AS rates
      ON sales.source_id = rates.source_id AND sales.currency = rates.currency AND sales.sale_date >= rates.rate_date
)
SELECT sale_id, sale_date, currency, rate_date, (units * 0.00000001)::DECIMAL(18, 8) AS fx_to_eur,
       $cents_in_euros AS amount_eur
FROM priced
