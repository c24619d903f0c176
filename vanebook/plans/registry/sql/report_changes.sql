WITH asked AS (
    SELECT *, unnest([DATE '2024-05-15', DATE '2024-06-15']) AS day FROM registry_objects
), listed AS (
    SELECT 'inactive' AS list_name, * FROM asked a
    WHERE EXISTS (
        SELECT 1 FROM object_statuses
        WHERE object_id = a.object_id AND status_code = 2
          AND a.day BETWEEN valid_from::DATE AND coalesce(valid_to::DATE, 'infinity'))
    UNION ALL
    SELECT 'without_plan', * FROM asked a
    WHERE NOT EXISTS (
        SELECT 1 FROM object_plans
        WHERE object_id = a.object_id AND a.day BETWEEN valid_from::DATE AND coalesce(valid_to::DATE, 'infinity'))
)
SELECT list_name, object_number, if(max(day) = DATE '2024-06-15', 'entered', 'left') AS change_kind
FROM listed
GROUP BY list_name, object_id, object_number
HAVING count(*) = 1
