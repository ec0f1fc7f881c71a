SELECT unnest(['NOK', 'EUR', 'SEK', 'PLN', 'RON', 'DKK', 'CZK']) AS code
