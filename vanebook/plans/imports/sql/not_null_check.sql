WITH required(model, field_name) AS (
    VALUES ('object', 'object_number'), ('status', 'object_id'), ('status', 'status_code'), ('status', 'valid_from'),
           ('plan', 'object_id'), ('plan', 'valid_from'), ('code', 'status_text'),
           ('reading', 'station_id'), ('reading', 'observed_at')
), cells AS (
    SELECT model, field_name, coalesce(trim(cell, ' '), '') = '' AS is_absent
    FROM registry_imports
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (object_number, object_id, status_code, valid_from, status_text))
    WHERE model <> 'reading'
    UNION ALL SELECT 'reading', 'station_id', station_id IS NULL FROM station_readings
    UNION ALL SELECT 'reading', 'observed_at', observed_at IS NULL FROM station_readings
)
SELECT model, field_name, count(is_absent) AS n_rows, count(*) FILTER (is_absent) AS n_absent, n_absent = 0 AS passed
FROM required LEFT JOIN cells USING (model, field_name)
GROUP BY model, field_name
