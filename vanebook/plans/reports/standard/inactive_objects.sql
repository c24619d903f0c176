-- The inactive periods (code 2) that have not ended by the report's day, future ones included.
SELECT "object_number", "valid_from" AS "inactive_from", "valid_to" AS "inactive_to"
FROM object_statuses JOIN registry_objects USING ("object_id")
WHERE "status_code" = 2 AND ("valid_to" IS NULL OR "valid_to" >= CURRENT_DATE)
