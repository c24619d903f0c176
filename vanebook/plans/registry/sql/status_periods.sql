SELECT status_id, object_id, valid_from AS status_from, valid_to AS status_to FROM object_statuses
