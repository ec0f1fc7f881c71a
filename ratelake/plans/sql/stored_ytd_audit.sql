WITH expected AS (
    WITH incoming AS ($pending_rates), rates AS ($merged_with_incoming)
    SELECT * EXCLUDE (exchange_rate) FROM ($ytd_of_rates)
), stored AS (SELECT * EXCLUDE (from_batch) FROM ($replace_ytd_dates))
SELECT * FROM ($audit_of_ytd)
