-- uses: typed_imports
WITH changes AS (
    SELECT import_id, object_id, status_code, valid_from
    FROM typed_imports SEMI JOIN registry_objects USING (object_id)
    WHERE model = 'status' AND coalesce(trim(raw.valid_to, ' '), '') = ''
      AND status_code IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id, valid_from ORDER BY import_id DESC) = 1
), together AS (
    SELECT 'stored' AS row_origin, status_id AS row_id, object_id, status_code, valid_from, valid_to
    FROM object_statuses
    UNION ALL
    SELECT 'imported', import_id, object_id, status_code, valid_from, NULL
    FROM changes ANTI JOIN object_statuses USING (object_id, status_code, valid_from)
)
SELECT * REPLACE (coalesce(
    valid_to, (SELECT min(c.valid_from) FROM changes c WHERE c.object_id = t.object_id AND c.valid_from > t.valid_from)
) AS valid_to)
FROM together t
