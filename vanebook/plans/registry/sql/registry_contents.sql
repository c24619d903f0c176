SELECT table_name, row_id, object_id, object_number, status_code, status_text, valid_from, valid_to
FROM (
    SELECT 'registry_objects' AS table_name, object_id AS row_id, * FROM registry_objects
    UNION ALL BY NAME SELECT 'object_statuses' AS table_name, status_id AS row_id, * FROM object_statuses
    UNION ALL BY NAME SELECT 'status_codes' AS table_name, status_code AS row_id, * FROM status_codes
    UNION ALL BY NAME SELECT 'object_plans' AS table_name, plan_id AS row_id, * FROM object_plans
)
