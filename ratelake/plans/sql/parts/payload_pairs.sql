-- The pair rates of each payload whose quotes are all usable.
WITH codes AS ($configured_codes), quotes AS (
    SELECT payload_id AS run_id, * FROM ($extract_quotes)
    QUALIFY bool_and(coalesce(isfinite(exchange_rate) AND exchange_rate > 0, false)) OVER (PARTITION BY payload_id)
)
SELECT * FROM ($pairs_of_quotes)
