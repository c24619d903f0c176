-- Per status, the registered objects that have it open but no unexpired plan, and for how long it has been open.
WITH open_statuses AS (
    SELECT object_id, status_code, count(*) AS n_periods, min(valid_from) AS open_since,
           sum(datediff(:as_of, CAST(valid_from AS DATE))) AS days_open
    FROM object_statuses
    WHERE valid_to IS NULL
    GROUP BY object_id, status_code
), planned AS (
    SELECT DISTINCT object_id FROM object_plans WHERE valid_to IS NULL OR valid_to >= CAST(:as_of AS TIMESTAMP_NTZ)
)
SELECT status_code, status_text, count(*) AS n_objects, min(open_since) AS open_since,
       sum(days_open) / sum(n_periods) AS mean_days_open
FROM open_statuses
JOIN status_codes USING (status_code)
LEFT SEMI JOIN registry_objects USING (object_id)
LEFT ANTI JOIN planned USING (object_id)
GROUP BY status_code, status_text;
