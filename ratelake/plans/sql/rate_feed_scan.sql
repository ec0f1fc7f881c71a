WITH payloads AS (
    SELECT payload_id, source_id,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN bool_or(is_malformed) THEN 'malformed'
                WHEN count(code) = 0 THEN 'empty'
                ELSE 'ok' END AS status
    FROM ($payload_entries)
    GROUP BY payload_id, source_id, http_status
)
SELECT payload_id, source_id, status, count(DISTINCT rate_date) AS date_count, count(rate_date) AS quote_count,
       min(rate_date) AS first_date, max(rate_date) AS last_date
FROM payloads LEFT JOIN ($flatten_rate_payload) USING (payload_id, source_id)
GROUP BY ALL
