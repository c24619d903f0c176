WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY object_id, valid_from ORDER BY status_id) > 1 AS is_tied,
           lead(status_id) OVER (PARTITION BY object_id ORDER BY valid_from, status_id) IS NOT NULL AS has_later,
           bool_or(valid_to IS NULL) OVER earlier AS open_before,
           max(valid_to) OVER earlier AS end_before
    FROM object_statuses
    WINDOW earlier AS (
        PARTITION BY object_id ORDER BY valid_from, status_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT status_id, 'unknown_code' AS issue, object_id FROM placed ANTI JOIN status_codes USING (status_code)
UNION ALL SELECT status_id, 'reversed', object_id FROM placed WHERE valid_to < valid_from
UNION ALL SELECT status_id, 'tied_start', object_id FROM placed WHERE is_tied
UNION ALL SELECT status_id, 'left_open', object_id FROM placed WHERE valid_to IS NULL AND has_later
UNION ALL SELECT status_id, 'overlap', object_id FROM placed WHERE open_before OR end_before > valid_from
UNION ALL SELECT status_id, 'gap', object_id FROM placed WHERE NOT open_before AND end_before < valid_from
