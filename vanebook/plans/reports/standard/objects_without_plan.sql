-- The objects with no plan that is open-ended or ends on the report's day or later.
SELECT "object_number"
FROM registry_objects
LEFT ANTI JOIN (
    SELECT DISTINCT "object_id" FROM object_plans WHERE "valid_to" IS NULL OR "valid_to" >= CURRENT_DATE
) USING ("object_id")
