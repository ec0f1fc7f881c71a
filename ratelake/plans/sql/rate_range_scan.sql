SELECT * EXCLUDE (currency_pair)
FROM ($labelled_rates)
WHERE year(rate_date) = 2024 AND currency_pair IN ('EUR/NOK', 'EUR/SEK', 'EUR/PLN')
