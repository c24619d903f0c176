WITH asked AS (
    SELECT *, unnest([DATE '2023-03-31', DATE '2023-06-30', DATE '2023-09-30', DATE '2023-12-31']) AS snapshot_date
    FROM registry_objects
)
SELECT snapshot_date, object_number, status_id, s.status_code, status_text
FROM asked a
LEFT JOIN object_statuses s
    ON s.object_id = a.object_id AND snapshot_date BETWEEN valid_from::DATE AND coalesce(valid_to::DATE, 'infinity')
LEFT JOIN status_codes c ON c.status_code = s.status_code
QUALIFY row_number() OVER (PARTITION BY snapshot_date, a.object_id ORDER BY valid_from DESC, status_id DESC) = 1
