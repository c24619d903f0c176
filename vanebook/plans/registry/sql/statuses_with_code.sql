SELECT * FROM object_statuses WHERE status_code = 2
