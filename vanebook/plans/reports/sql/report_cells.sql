-- uses: current_previous_status, inactive_objects, latest_status, objects_without_plan
WITH open_without_plan AS (
    SELECT status_code, status_text, count(DISTINCT object_id) AS n_objects, min(valid_from)::DATE AS open_since,
           printf('%.0f', avg(DATE '2024-06-15' - valid_from::DATE)) AS mean_days_open
    FROM object_statuses JOIN status_codes USING (status_code) JOIN registry_objects USING (object_id)
    WHERE valid_to IS NULL AND object_number IN (SELECT object_number FROM objects_without_plan)
    GROUP BY status_code, status_text
), results AS (
    SELECT 'current_previous_status' AS report_name, [object_number::TEXT, current_status, previous_status] AS cells
    FROM current_previous_status
    UNION ALL SELECT 'inactive_objects', [object_number::TEXT, inactive_from::DATE::TEXT, inactive_to::DATE::TEXT]
    FROM inactive_objects
    UNION ALL SELECT 'latest_status', [object_number::TEXT, status_text, status_from::DATE::TEXT] FROM latest_status
    UNION ALL SELECT 'objects_without_plan', [object_number::TEXT] FROM objects_without_plan
    UNION ALL SELECT 'open_statuses_without_plan',
                     [status_code::TEXT, status_text, n_objects::TEXT, open_since::TEXT, mean_days_open]
    FROM open_without_plan
), cells AS (
    SELECT report_name, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM (SELECT *, row_number() OVER () AS row_no FROM results)
), checked AS (
    SELECT *, trim(cell, ' ') AS bare,
           CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND bare NOT LIKE '0000%' THEN TRY_CAST(bare[:10] AS DATE)::TEXT END AS day,
           bool_and(day IS NOT NULL OR coalesce(bare, '') = '') OVER (PARTITION BY report_name, place) AS only_days
    FROM cells
)
SELECT report_name, list(if(only_days, day, cell) ORDER BY place) AS cells FROM checked GROUP BY report_name, row_no
