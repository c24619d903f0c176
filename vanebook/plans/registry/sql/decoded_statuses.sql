SELECT status_id, object_id, status_code, status_text FROM object_statuses JOIN status_codes USING (status_code)
