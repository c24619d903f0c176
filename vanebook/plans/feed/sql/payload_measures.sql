-- uses: payload_objects
WITH numbers AS (
    SELECT *, [CASE WHEN json_type(fields[name]) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN fields[name]::TEXT::DOUBLE END
               FOR name IN ['temperature', 'wind_speed', 'precipitation']] AS found
    FROM payload_objects
)
SELECT data, found[1] AS temperature,
       CASE WHEN regexp_full_match(fields['humidity'], '-?\d+') THEN TRY_CAST(fields['humidity']::TEXT AS INT) END
           AS humidity,
       found[2] AS wind_speed, found[3] AS precipitation
FROM numbers
