SELECT * EXCLUDE (id, created_at, updated_at), base_currency || '/' || quote_currency AS currency_pair FROM daily_rates
