SELECT object_id, max(valid_from) AS latest_from FROM object_statuses GROUP BY object_id
