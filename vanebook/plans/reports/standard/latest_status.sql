-- Each object's most recently started status. Ties all stay; one with an unknown code gives no row.
SELECT "object_number", "status_text", "valid_from" AS "status_from"
FROM (SELECT *, rank() OVER (PARTITION BY "object_id" ORDER BY "valid_from" DESC) AS "place" FROM object_statuses)
JOIN registry_objects USING ("object_id")
JOIN status_codes USING ("status_code")
WHERE "place" = 1
