SELECT status_id, object_number, status_code, valid_from, valid_to
FROM object_statuses JOIN registry_objects USING (object_id)
