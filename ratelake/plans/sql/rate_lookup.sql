SELECT * FROM ($labelled_rates) WHERE currency_pair = 'EUR/NOK' AND rate_date = '2024-12-15'
