SELECT table_name AS object_name, 'table' AS object_kind, row_count FROM ($table_row_counts)
UNION ALL SELECT 'latest_rates', 'view', count(*) FROM ($latest_rates)
UNION ALL SELECT 'latest_ytd', 'view', count(*) FROM ($latest_ytd)
