WITH rates AS (SELECT * FROM daily_rates)
SELECT * EXCLUDE (exchange_rate) FROM ($ytd_of_rates)
