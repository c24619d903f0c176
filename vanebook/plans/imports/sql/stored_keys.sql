SELECT 'object' AS model, object_id AS record_id FROM registry_objects
UNION ALL SELECT 'status', status_id FROM object_statuses
UNION ALL SELECT 'plan', plan_id FROM object_plans
UNION ALL SELECT 'code', status_code FROM status_codes
