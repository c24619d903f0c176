WITH objects AS (
    FROM (FROM registry_objects UNION ALL BY NAME FROM object_revisions WHERE changed_at <= '2024-06-22 12:00:00')
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY changed_at DESC NULLS LAST, revision_id DESC) = 1
), statuses AS (
    FROM (FROM object_statuses UNION ALL BY NAME FROM status_revisions WHERE changed_at <= '2024-06-22 12:00:00')
    QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY changed_at DESC NULLS LAST, revision_id DESC) = 1
), plans AS (
    FROM (FROM object_plans UNION ALL BY NAME FROM plan_revisions WHERE changed_at <= '2024-06-22 12:00:00')
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY changed_at DESC NULLS LAST, revision_id DESC) = 1
), decoded AS (
    FROM statuses JOIN status_codes USING (status_code)
)
SELECT 'current_previous_status' AS report_name, object_number,
       arg_max(status_text, (valid_from, status_id)) FILTER (valid_to IS NULL) AS current_status,
       arg_max(status_text, (valid_to, status_id)) FILTER (valid_to IS NOT NULL) AS previous_status
FROM objects LEFT JOIN decoded USING (object_id)
GROUP BY object_id, object_number
UNION ALL BY NAME
SELECT 'inactive_objects' AS report_name, object_number, valid_from AS inactive_from, valid_to AS inactive_to
FROM statuses JOIN objects USING (object_id)
WHERE status_code = 2 AND coalesce(valid_to::DATE >= DATE '2024-06-22', true)
UNION ALL BY NAME
SELECT 'latest_status' AS report_name, object_number, status_text, valid_from AS status_from
FROM decoded JOIN objects USING (object_id)
WHERE valid_from = (SELECT max(valid_from) FROM statuses WHERE statuses.object_id = decoded.object_id)
UNION ALL BY NAME
SELECT 'objects_without_plan' AS report_name, object_number
FROM objects
WHERE object_id NOT IN (SELECT object_id FROM plans WHERE coalesce(valid_to::DATE >= DATE '2024-06-22', true))
