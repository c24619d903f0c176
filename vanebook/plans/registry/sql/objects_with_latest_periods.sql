-- uses: latest_status_rows, latest_plan
SELECT object_number,
       (SELECT max(status_id) FROM latest_status_rows WHERE object_id = o.object_id) AS status_id,
       (SELECT plan_id FROM latest_plan WHERE object_id = o.object_id) AS plan_id
FROM registry_objects o
