WITH codes AS (SELECT currency_code AS code FROM dim_currencies WHERE is_active OR currency_code = 'EUR'),
     quotes AS (SELECT 0 AS run_id, * FROM ($winning_quotes))
SELECT * EXCLUDE (run_id) FROM ($pairs_of_quotes)
