-- uses: open_statuses_ranked, closed_statuses_ranked
SELECT object_number, o.status_text AS current_status, valid_from AS current_from,
       c.status_text AS previous_status, valid_to AS previous_to
FROM (SELECT * FROM open_statuses_ranked WHERE rank_no = 1) o
FULL JOIN (SELECT * FROM closed_statuses_ranked WHERE rank_no = 1) c USING (object_id)
JOIN registry_objects USING (object_id)
