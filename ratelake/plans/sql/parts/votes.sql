SELECT * FROM ($winning_quotes)
WHERE quote_currency != 'EUR' AND quote_currency IN (SELECT currency_code FROM dim_currencies)
