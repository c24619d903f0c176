-- uses: open_statuses_ranked, unended_inactive_periods, unexpired_plans
SELECT object_number,
       (SELECT count(*) FROM object_statuses WHERE object_id = o.object_id) AS n_statuses,
       (SELECT count(*) FROM object_plans WHERE object_id = o.object_id) AS n_plans,
       (SELECT max(valid_from) FROM object_statuses WHERE object_id = o.object_id) AS latest_from,
       (SELECT status_text FROM open_statuses_ranked WHERE object_id = o.object_id AND rank_no = 1) AS current_status,
       object_id IN (SELECT object_id FROM unended_inactive_periods) AS is_inactive,
       object_id IN (SELECT object_id FROM unexpired_plans) AS has_plan
FROM registry_objects o
