SELECT * EXCLUDE (fetched_at)
FROM ($flatten_rate_payload)
WHERE rate_date BETWEEN '2024-01-01' AND '2025-01-10'
  AND quote_currency IN ($configured_codes) AND quote_currency != 'EUR'
