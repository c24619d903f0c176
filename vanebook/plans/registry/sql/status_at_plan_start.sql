WITH starts AS (
    SELECT * FROM object_statuses
    QUALIFY row_number() OVER (PARTITION BY object_id, valid_from ORDER BY status_id DESC) = 1
)
SELECT plan_id, p.object_id, status_id, s.status_code, status_text,
       CASE WHEN status_id IS NOT NULL THEN coalesce(s.valid_to::DATE >= p.valid_from::DATE, true) END AS still_valid
FROM object_plans p
ASOF LEFT JOIN starts s ON s.object_id = p.object_id AND p.valid_from >= s.valid_from
LEFT JOIN status_codes c ON c.status_code = s.status_code
