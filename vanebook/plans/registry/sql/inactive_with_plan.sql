-- uses: unended_inactive_periods, unexpired_plans
SELECT * FROM (
    SELECT object_number,
           (SELECT min(valid_from) FROM unended_inactive_periods WHERE object_id = o.object_id) AS inactive_from,
           (SELECT count(*) FROM unexpired_plans WHERE object_id = o.object_id) AS n_plans
    FROM registry_objects o)
WHERE inactive_from IS NOT NULL AND n_plans > 0
