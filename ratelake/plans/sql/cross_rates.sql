WITH codes AS ($configured_codes), quotes AS (SELECT 0 AS run_id, * FROM ($winning_quotes))
SELECT * EXCLUDE (run_id) FROM ($pairs_of_quotes)
