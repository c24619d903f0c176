SELECT child_table, child_id, object_id, object_number, status_code, valid_from, valid_to
FROM (
    SELECT 'object_statuses' AS child_table, status_id AS child_id, object_id, status_code, valid_from, valid_to
    FROM object_statuses
    UNION ALL
    SELECT 'object_plans', plan_id, object_id, NULL, valid_from, valid_to FROM object_plans
) LEFT JOIN registry_objects USING (object_id)
