WITH parsed AS (
    SELECT r AS raw,
           [CASE WHEN regexp_full_match(trim(x, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(x, ' ') AS BIGINT) END
            FOR x IN [record_id, object_id, object_number, status_code]] AS integers,
           [CASE WHEN regexp_full_match(trim(x, ' '), '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                  AND trim(x, ' ') NOT LIKE '0000%' THEN TRY_CAST(trim(x, ' ') AS TIMESTAMP) END
            FOR x IN [valid_from, valid_to]] AS times
    FROM registry_imports r
)
SELECT raw.import_id, raw.model, raw, integers[1] AS record_id, integers[2] AS object_id, integers[3] AS object_number,
       integers[4] AS status_code, times[1] AS valid_from, times[2] AS valid_to
FROM parsed
