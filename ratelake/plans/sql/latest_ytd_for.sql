SELECT * FROM ($latest_ytd) WHERE currency_pair = 'EUR/NOK'
