WITH rates AS (SELECT * FROM daily_rates)
SELECT * FROM ($ytd_of_rates)
