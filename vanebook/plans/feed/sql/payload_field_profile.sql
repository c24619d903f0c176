-- uses: payload_objects
WITH found AS (
    SELECT station_id, run_date, '$.' || field.key AS field_path,
           CASE json_type(field.value)
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
    FROM (SELECT *, unnest(map_entries(fields)) AS field FROM bulk_source JOIN payload_objects USING (data))
    UNION ALL
    SELECT station_id, run_date, '$', if(data IS NULL, 'absent', 'not_object')
    FROM bulk_source ANTI JOIN payload_objects USING (data)
)
SELECT field_path, json_type, count(*) AS n_records, count(DISTINCT station_id) AS n_stations,
       min(run_date) AS first_run, max(run_date) AS last_run
FROM found
GROUP BY field_path, json_type
