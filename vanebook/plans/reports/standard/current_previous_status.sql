-- Every object's open status that started last and closed status that ended last. Ties go to the last entered.
SELECT "object_number", "current_status", "previous_status"
FROM registry_objects
LEFT JOIN (
    SELECT "object_id",
           max_by("status_text", ("valid_from", "status_id")) FILTER (WHERE "valid_to" IS NULL) AS "current_status",
           max_by("status_text", ("valid_to", "status_id")) FILTER (WHERE "valid_to" IS NOT NULL) AS "previous_status"
    FROM object_statuses JOIN status_codes USING ("status_code")
    GROUP BY "object_id"
) USING ("object_id")
