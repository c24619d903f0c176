-- uses: typed_imports, stored_keys
WITH by_fields AS (
    SELECT *,
           CASE model WHEN 'object' THEN [raw.object_number] WHEN 'code' THEN [raw.status_text]
                      WHEN 'plan' THEN [raw.object_id, raw.valid_from]
                      WHEN 'status' THEN [raw.object_id, raw.valid_from, raw.status_code] END AS required,
           CASE WHEN required IS NULL THEN 'bad_model'
                WHEN list_contains([coalesce(trim(x, ' '), '') FOR x IN required], '') THEN 'missing_field'
                WHEN (trim(raw.record_id, ' ') <> '' AND record_id IS NULL)
                  OR (model = 'object' AND object_number IS NULL)
                  OR (model = 'status' AND status_code IS NULL)
                  OR (model IN ('plan', 'status') AND (
                      object_id IS NULL OR valid_from IS NULL OR (trim(raw.valid_to, ' ') <> '' AND valid_to IS NULL)))
                THEN 'bad_type' END AS field_fault
    FROM typed_imports
), by_key AS (
    SELECT *, coalesce(field_fault, CASE WHEN record_id IS NOT NULL AND (
               row_number() OVER (PARTITION BY field_fault, model, record_id ORDER BY import_id) > 1
               OR EXISTS (SELECT 1 FROM stored_keys s WHERE s.model = i.model AND s.record_id = i.record_id))
           THEN 'duplicate_key' END) AS key_fault
    FROM by_fields i
), by_number AS (
    SELECT *, coalesce(key_fault, CASE WHEN model = 'object' AND (
               row_number() OVER (PARTITION BY key_fault, model, object_number ORDER BY import_id) > 1
               OR object_number IN (SELECT object_number FROM registry_objects))
           THEN 'duplicate_number' END) AS fault
    FROM by_key
), owners AS (
    SELECT object_id FROM registry_objects
    UNION SELECT record_id FROM by_number WHERE model = 'object' AND fault IS NULL AND record_id IS NOT NULL
)
SELECT import_id, model,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN model IN ('plan', 'status') AND object_id NOT IN (SELECT object_id FROM owners) THEN 'unknown_object'
            ELSE 'accepted' END AS verdict
FROM by_number
