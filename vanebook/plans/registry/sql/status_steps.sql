SELECT *, lead(status_code) OVER w AS next_code, lead(valid_from) OVER w AS next_from
FROM object_statuses
WINDOW w AS (PARTITION BY object_id ORDER BY valid_from, status_id)
QUALIFY next_from IS NOT NULL
