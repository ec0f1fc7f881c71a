WITH rates AS (SELECT * FROM ($cross_rates) WHERE rate_date BETWEEN '2024-01-01' AND '2024-12-16')
SELECT * FROM ($leaderboard_of_rates)
