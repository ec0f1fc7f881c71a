WITH rates AS (SELECT * FROM daily_rates)
SELECT * EXCLUDE (std_dev_ytd) FROM ($leaderboard_of_rates)
