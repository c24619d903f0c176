SELECT object_id, count(*) - count(valid_to) AS n_open, count(valid_to) AS n_closed
FROM object_statuses
GROUP BY object_id
