-- DuckDB's parser tolerates trailing commas, NaN and Infinity, so those are looked for outside the strings.
WITH logged AS (
    SELECT 'roster' AS endpoint, response_id, run_date, NULL AS requested_id, http_status, body FROM roster_responses
    UNION ALL SELECT 'bulk', response_id, run_date, NULL, http_status, body FROM bulk_responses
    UNION ALL SELECT 'station', response_id, run_date, station_id, http_status, body FROM station_responses
), shaped AS (
    SELECT *,
           CASE WHEN http_status < 400 AND json_valid(body) AND NOT regexp_matches(
               regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf') THEN body END AS document,
           CASE WHEN endpoint = 'station' AND json_type(document) = 'OBJECT' THEN [document::JSON]
                WHEN endpoint <> 'station' AND json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
           END AS elements
    FROM logged
), picked AS (
    SELECT *, list_transform(elements, lambda e: list_transform(
               if(endpoint = 'roster', ['station_id'], ['station_id', 'data', 'last_updated']),
               lambda k: list_reverse(json_extract(e, '$.*'))[list_position(list_reverse(json_keys(e)), k)])) AS fields
    FROM shaped
), typed AS (
    SELECT *, list_transform(fields, lambda f, place: {
               item_index: (place - 1)::INT,
               station_id: CASE WHEN regexp_full_match(f[1], '-?\d+') THEN TRY_CAST(f[1]::TEXT AS BIGINT) END,
               data: f[2] ->> '$',
               last_updated: CASE WHEN regexp_full_match(f[3], '"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"')
                                   AND f[3] NOT LIKE '"0000%' THEN TRY_CAST(f[3] ->> '$' AS TIMESTAMP) END,
               data_type: json_type(f[2]),
               time_type: json_type(f[3])}) AS items
    FROM picked
)
SELECT endpoint, response_id, run_date, requested_id, body, items, len(elements)::INT AS n_items,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'not_json'
            WHEN elements IS NULL THEN 'wrong_shape'
            WHEN list_count(flatten(fields)) < len(flatten(fields)) THEN 'missing_key'
            WHEN list_bool_or([i.station_id IS NULL OR i.data_type NOT IN ('VARCHAR', 'NULL')
                               OR (i.time_type <> 'NULL' AND i.last_updated IS NULL) FOR i IN items]) THEN 'bad_type'
            ELSE 'sound' END AS verdict
FROM typed
