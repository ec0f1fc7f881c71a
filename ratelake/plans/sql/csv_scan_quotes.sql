WITH files AS (
    SELECT file_id, source_id,
           list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda line: line != '') AS lines
    FROM quote_files
), split AS (
    SELECT file_id, source_id, line_no,
           list_transform(
               regexp_extract_all(line || ',', ' *("[^"]*"|[^,]*) *,', 1),
               lambda field: nullif(trim(trim(field, '"'), ' '), '')
           ) AS fields
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no FROM files)
), bound AS (
    SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS header,
           fields[list_position(header, 'rate_date')] AS day,
           fields[list_position(header, 'exchange_rate')] AS rate
    FROM split
)
SELECT file_id, line_no::INTEGER AS line_no, source_id,
       CASE WHEN list_sort(header) IS DISTINCT FROM ['base_currency', 'exchange_rate', 'quote_currency', 'rate_date']
                THEN 'bad_header'
            WHEN len(fields) != 4 THEN 'bad_shape'
            WHEN day IS DISTINCT FROM TRY_CAST(day AS DATE)::VARCHAR THEN 'bad_value'
            WHEN NOT regexp_full_match(rate, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'bad_value'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN TRY_CAST(day AS DATE) END AS rate_date,
       CASE WHEN status = 'ok' THEN upper(fields[list_position(header, 'base_currency')]) END AS base_currency,
       CASE WHEN status = 'ok' THEN upper(fields[list_position(header, 'quote_currency')]) END AS quote_currency,
       CASE WHEN status = 'ok' THEN TRY_CAST(rate AS DOUBLE) END AS exchange_rate
FROM bound
WHERE line_no > 0
