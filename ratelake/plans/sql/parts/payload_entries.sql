-- Every distinct payload with each entry of its `rates`, or with nulls if it has none.
WITH bodies AS (
    SELECT DISTINCT payload_id, source_id, fetched_at, http_status,
           json_extract(CASE WHEN json_valid(body) THEN body END, 'rates') AS rates
    FROM feed_payloads
), days AS (
    SELECT payload_id, day.key AS day, day.value AS quotes, day.type AS day_type
    FROM bodies, json_each(rates) AS day
), entries AS (
    SELECT payload_id, day, entry.id AS place, upper(trim(entry.key, ' ')) AS code, entry.type, entry.value
    FROM days, json_each(quotes) AS entry
)
SELECT payload_id, source_id, fetched_at, http_status, place, code,
       CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN TRY_CAST(day AS DATE) END AS rate_date,
       TRY_CAST(value AS DOUBLE) AS rate,
       json_type(rates) IS DISTINCT FROM 'OBJECT'
           OR day IS NOT NULL AND (rate_date IS NULL OR day_type != 'OBJECT')
           OR coalesce(type NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false) AS is_malformed
FROM bodies LEFT JOIN days USING (payload_id) LEFT JOIN entries USING (payload_id, day)
