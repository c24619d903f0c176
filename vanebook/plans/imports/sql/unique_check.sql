-- uses: typed_imports
SELECT 'object_number' AS rule_name, object_number AS key_id, NULL::TIMESTAMP AS key_time, count(*) AS n_rows
FROM (
    SELECT object_number FROM registry_objects UNION ALL SELECT object_number FROM typed_imports WHERE model = 'object')
GROUP BY object_number
HAVING count(object_number) > 1
UNION ALL
SELECT 'reading_key', station_id, observed_at, count(*)
FROM station_readings
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
GROUP BY station_id, observed_at
HAVING count(*) > 1
