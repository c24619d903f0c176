-- uses: open_statuses_ranked, closed_statuses_ranked
SELECT object_number,
       (SELECT status_text FROM open_statuses_ranked WHERE object_id = o.object_id AND rank_no = 1) AS current_status,
       (SELECT status_text FROM closed_statuses_ranked WHERE object_id = o.object_id AND rank_no = 1) AS previous_status
FROM registry_objects o
