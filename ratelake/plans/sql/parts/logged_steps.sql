-- The log of a run over all payloads, with `has_error` in place of the message, whose wording is open.
WITH runs AS (
    SELECT payload_id, source_id, coalesce(quote_rows, 0) AS quote_rows, coalesce(is_usable, false) AS is_usable,
           2 * coalesce(pair_rows, 0) AS fact_rows
    FROM (SELECT DISTINCT payload_id, source_id FROM feed_payloads)
    LEFT JOIN (
        SELECT payload_id, count(*) AS quote_rows,
               bool_and(coalesce(isfinite(exchange_rate) AND exchange_rate > 0, false)) AS is_usable
        FROM ($extract_quotes)
        GROUP BY ALL
    ) USING (payload_id)
    LEFT JOIN (SELECT run_id AS payload_id, count(*) AS pair_rows FROM ($payload_pairs) GROUP BY ALL) USING (payload_id)
), steps AS (
    SELECT payload_id, source_id, 'extract' AS etl_step, quote_rows > 0 AS succeeds, quote_rows AS handled FROM runs
    UNION ALL SELECT payload_id, source_id, 'transform', is_usable, fact_rows FROM runs WHERE quote_rows > 0
    UNION ALL SELECT payload_id, source_id, 'load', true, fact_rows FROM runs WHERE is_usable
)
SELECT payload_id, source_id, etl_step, 'running' AS status, 0 AS rows_processed, false AS has_error FROM steps
UNION ALL
SELECT payload_id, source_id, etl_step, if(succeeds, 'success', 'failed'), handled::INTEGER, NOT succeeds FROM steps
