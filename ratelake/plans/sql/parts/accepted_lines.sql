SELECT * FROM ($staged_lines) WHERE batch_id NOT IN (SELECT batch_id FROM ($staged_rate_violations))
