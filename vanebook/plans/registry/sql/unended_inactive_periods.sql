SELECT * FROM object_statuses WHERE status_code = 2 AND coalesce(valid_to::DATE >= DATE '2024-06-15', true)
